"""Pack sequences into length-bucketed batches, with bucket boundaries chosen to minimise total padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.storage.workspace import materialize

# Approximate maximum shard size. Buckets are ranked in shards so that no task has to hold an entire bucket.
_SEQUENCES_PER_SHARD = 1_000_000
_MIN_SHARDS = 256


def pack_batches(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 8,
    token_budget: int = 65_536,
) -> DataFrame:
    """Expand `(doc_id, n_tokens)` into one row per sequence and assign each a batch and slot.

    Long documents are split into sequences of `max_length` plus a remainder, so no tokens are dropped. The
    output columns are `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and `slot`.
    Each batch holds as many padded sequences from one bucket as fit in `token_budget`, and only a bucket's
    last batch may be partial. Batch ids are consecutive and start at 0.

    Sequences are ordered by a hash of their id, start and length, which makes shuffling and tie-breaking
    deterministic. Duplicate rows and rows with a null id are all packed. A document with a null or
    non-positive token count gets one row with zero tokens and no batch. Empty input gives empty
    output, and other input columns are ignored.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a sequence of the greatest length"
        )
    n_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = (
        materialize(docs.select("doc_id", n_tokens.alias("total")))
        .withColumn("token_start", F.explode(start_offsets))
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(total - token_start, {max_length}) AS n_tokens",
        )
    )
    non_empty = sequences.where("n_tokens > 0")
    # Safe to collect: the histogram has at most `max_length` rows regardless of corpus size.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    batched = _assign_batches(
        non_empty,
        histogram,
        compute_bucket_bounds(histogram, buckets) or [max_length],
        token_budget,
    )
    return batched.unionByName(
        sequences.where("n_tokens = 0"), allowMissingColumns=True
    )


def compute_bucket_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` ascending upper bounds that minimise total padding for a length histogram."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *map(histogram.get, lengths)])
    buckets = min(buckets, len(lengths))
    # `min_cost[k, end]` is the minimum padded token count for the first `end` lengths using k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    bounds, end = [], len(lengths)
    for k in range(buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = backpointers[k, end]
    return bounds[::-1]


def _assign_batches(
    sequences: DataFrame,
    histogram: Mapping[int, int],
    bounds: list[int],
    token_budget: int,
) -> DataFrame:
    """Assign batches and slots from each sequence's index in its bucket (shard offset plus rank within the shard)."""
    cumulative_counts = [
        sum(count for length, count in histogram.items() if length <= bound)
        for bound in bounds
    ]
    batch_sizes = token_budget // np.array(bounds)
    batch_counts = -(-np.diff(cumulative_counts, prepend=0) // batch_sizes)
    n_shards = max(cumulative_counts[-1] // _SEQUENCES_PER_SHARD, _MIN_SHARDS)

    bucket = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens")))
    sort_key = F.xxhash64("doc_id", "token_start", "n_tokens")
    sharded = sequences.withColumns(
        {"bucket": bucket, "draw": sort_key, "shard": F.pmod(sort_key, F.lit(n_shards))}
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", shard_offset.alias("earlier"))
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("draw", "doc_id", "token_start")
    )
    ranked = sharded.withColumn("rank", rank).join(offsets, ["bucket", "shard"])

    index_in_bucket = F.col("earlier") + F.col("rank") - 1
    padded_length, batch_size, first_batch_id = (
        F.lit(list(map(int, values)))[F.col("bucket")]
        for values in (bounds, batch_sizes, np.cumsum(batch_counts) - batch_counts)
    )
    return ranked.select(
        *sequences.columns,
        "bucket",
        padded_length.cast("long").alias("padded_length"),
        (first_batch_id + F.call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).cast("int").alias("slot"),
    )
