"""Classify support tickets into feature areas based on their subject."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.conditions import is_true
from tillmark.functions.dates import timestamp_literal
from tillmark.functions.text import phrases, words
from tillmark.learning.store import ModelStore
from tillmark.sources.reader import Source
from tillmark.storage.workspace import materialize, resolve_target
from tillmark.warehouse import Warehouse

_NUM_HASHED_FEATURES = 1 << 14


def ticket_routing(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    train_before: date = date(2026, 1, 1),
) -> DataFrame:
    """Train and save a classifier on labelled tickets before `train_before`, then route all other tickets.

    The report in the model directory compares accuracy on the labelled holdout tickets with a
    majority-class baseline. If there is no training data, `predicted_area` is null.
    """
    tickets = Warehouse(spark, source)["stg_support_tickets"]
    is_training = F.col("feature_area").isNotNull() & (
        F.col("created_at") < timestamp_literal(train_before)
    )
    training = tickets.where(is_training)
    holdout = tickets.where(~is_true(is_training))
    if training.isEmpty():
        return holdout.selectExpr(
            "ticket_id",
            "feature_area",
            "string(NULL) AS predicted_area",
            "0D AS confidence",
        )

    store = ModelStore(spark, resolve_target(spark, target), "routing_model")
    store.save(train_router(training))
    model = store.load()
    routed = materialize(
        predict_ticket_area(model, holdout).select(
            "ticket_id", "feature_area", "predicted_area", "confidence"
        )
    )

    area = F.col("feature_area")
    majority_class = model.stages[-1].getLabels()[0]
    store.save_report(
        routed.agg(
            F.count(area).alias("labelled_tickets"),
            F.avg((area == F.col("predicted_area")).cast("double")).alias("accuracy"),
            F.avg((area == majority_class).cast("double")).alias(
                "commonest_area_share"
            ),
        )
    )
    return routed


def train_router(tickets: DataFrame) -> PipelineModel:
    """Fit a fixed-size Naive Bayes model on the subject's hashed unigrams and bigrams in one counting pass."""
    label_indexer = StringIndexer(inputCol="feature_area", outputCol="label").fit(
        tickets
    )
    stages = [
        HashingTF(
            inputCol="phrases",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_area",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(_with_ngrams(tickets.select("feature_area", "subject")))
    )


def predict_ticket_area(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add `predicted_area` and the model's `confidence` to `tickets`, using only the subject."""
    confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    routed = model.transform(_with_ngrams(tickets))
    return routed.select(
        *tickets.columns, "predicted_area", confidence.alias("confidence")
    )


def _with_ngrams(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("words", words("subject")).withColumn(
        "phrases", phrases("words")
    )
