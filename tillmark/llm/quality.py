"""A fastText-style quality classifier using subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2016).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to label probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.corpus import text_bytes
from tillmark.llm.hashing import MULTIPLIER, code_points, word_hashes
from tillmark.llm.sampling import bounded_sample
from tillmark.llm.splitting import split_at_safe_boundaries
from tillmark.llm.tasks import Batches, make_text_udf, configure_python_workers
from tillmark.storage.workspace import ScratchSpace

_NUM_LABELS = 2
_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    At most `max_examples` labelled documents are sampled by a hash of their ids. Up to `max_shards`
    tasks each run SGD on one shard of the sample, and their models are averaged after each epoch.
    """

    hash_bits: int = 18
    dimensions: int = 8
    longest_ngram: int = 4
    max_examples: int = 20_000
    max_shards: int = 6
    shard_examples: int = 1_000
    epochs: int = 5
    learning_rate: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights. `embeddings` has one row per hash bucket; `output` has one per label, with the bias last."""

    embeddings: np.ndarray
    output: np.ndarray
    longest_ngram: int

    @classmethod
    def untrained(cls, config: TrainingConfig) -> "QualityModel":
        """Initialize a model that scores every text 0.5."""
        output = (
            np.random.default_rng(0)
            .normal(size=(_NUM_LABELS, config.dimensions + 1))
            .astype(np.float32)
        )
        output[:, -1] = 0
        return cls(
            np.zeros((1 << config.hash_bits, config.dimensions), np.float32),
            output,
            config.longest_ngram,
        )

    def features(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield each text chunk's embedding indices for words, word bigrams and character n-grams, keeping duplicates."""
        return map(
            self._features_of,
            split_at_safe_boundaries(text.decode(errors="replace"), _CHUNK_CHARS),
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        # The output layer is linear, so it can be applied to the embedding table before averaging.
        weight_diff = self.output[1] - self.output[0]
        feature_logits = self.embeddings @ weight_diff[:-1]

        def compute_margin(text: bytes) -> float:
            sums, counts = zip(
                *(
                    (feature_logits.take(indices).sum(dtype=float), len(indices))
                    for indices in self.features(text)
                )
            )
            return sum(sums) / sum(counts) + weight_diff[-1]

        return (1 + np.tanh(np.array(list(map(compute_margin, texts))) / 2)) / 2

    def descend(self, text: bytes, label: int, rate: float) -> None:
        """Take one stochastic gradient descent step on the cross-entropy loss of one example."""
        features = np.concatenate(
            [indices.astype(np.int32) for indices in self.features(text)]
        )
        indices, counts = np.unique(features, return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = self.embeddings.take(indices, axis=0)
        hidden = np.append(frequencies @ vectors, np.float32(1))
        logits = self.output @ hidden
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[label] -= 1
        # Scale the update so that the mean embedding moves by the same amount regardless of text length.
        self.embeddings[indices] = vectors - np.outer(
            frequencies / (frequencies @ frequencies),
            rate * error @ self.output[:, :-1],
        )
        self.output[:] -= rate * np.outer(error, hidden)

    def _features_of(self, chunk: str) -> np.ndarray:
        words = word_hashes(chunk.encode())
        # All bigrams of two identical words map to the same feature.
        hashes = [
            words,
            np.where(words[1:] == words[:-1], 1, words[:-1] * MULTIPLIER + words[1:]),
        ]
        ngrams = chars = code_points(f" {chunk} ").astype(np.uint64)
        for offset in range(1, self.longest_ngram):
            ngrams = ngrams[:-1] * MULTIPLIER + chars[offset:]
            hashes.append(ngrams)
        return (
            (np.concatenate(hashes) * MULTIPLIER)
            >> (65 - len(self.embeddings).bit_length())
        ).view(np.int64)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on `labels`, which holds `(doc_id, label)` with 1 for high quality and 0 for low quality.

    Other labels, null ids and labels with no matching document are ignored. Rows are deduplicated by id,
    keeping the minimum label and the maximum text. Null texts are treated as empty, and long texts are
    not truncated. With no examples, the model scores every text 0.5. The result is independent of input
    partitioning, and no other columns are read.
    """
    spark = docs.sparkSession
    configure_python_workers(spark)
    model = QualityModel.untrained(config)
    with ScratchSpace() as scratch:
        examples = scratch.store(
            _sample_training_examples(docs, labels, config.max_examples)
        )
        num_examples = examples.count()
        num_shards = min(ceil(num_examples / config.shard_examples), config.max_shards)
        for epoch in range(config.epochs if num_examples else 0):
            hashed = examples.withColumn("draw", F.xxhash64("doc_id", F.lit(epoch)))
            sharded = hashed.repartitionById(
                num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
            )
            broadcast_model = spark.sparkContext.broadcast(model)
            train_shard = partial(
                _run_gradient_descent,
                broadcast_model,
                config.learning_rate * (1 - epoch / config.epochs),
            )
            shard_models = sharded.sortWithinPartitions("draw").mapInArrow(
                train_shard, "embeddings binary, output binary"
            )
            model = _average_models(model, shard_models.toArrow())
            broadcast_model.destroy()
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`, 1 if `score >= threshold`.

    Only the text column is read. A null text is scored as an empty one, whose only feature is the bigram of
    its padding. All rows are preserved, including duplicates and null ids. Empty input gives empty output,
    and existing columns with those names are overwritten. The model has a fixed size, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: broadcast_model.value.scores(texts), "double"
    )
    scored = docs.withColumn("score", score_udf(text_bytes()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a sample of `(doc_id, label, text)`. Ids are sampled first, so only the sampled texts are shuffled."""
    texts = docs.select("doc_id", text_bytes().alias("text"))
    valid_labels = (
        labels.select("doc_id", "label")
        .where("label IN (0, 1)")
        .join(texts, "doc_id", "left_semi")
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = bounded_sample(deduplicated_labels, "doc_id", max_examples)
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def _run_gradient_descent(start: Broadcast, rate: float, batches: Batches) -> Batches:
    model = QualityModel(
        start.value.embeddings.copy(),
        start.value.output.copy(),
        start.value.longest_ngram,
    )
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            model.descend(text.as_py(), label.as_py(), rate)
    yield pa.record_batch(
        {"embeddings": [model.embeddings.tobytes()], "output": [model.output.tobytes()]}
    )


def _average_models(base_model: QualityModel, shard_models: pa.Table) -> QualityModel:
    def average_weights(name: str) -> np.ndarray:
        total = sum(
            np.frombuffer(weights.as_buffer(), np.float32)
            for weights in shard_models[name]
        )
        return total.reshape(getattr(base_model, name).shape) / len(shard_models)

    return QualityModel(
        average_weights("embeddings"),
        average_weights("output"),
        base_model.longest_ngram,
    )
