"""Deduplication and latest-record selection. Each step aggregates, so hot keys are reduced before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.frames import get_shuffle_partitions

_DUPLICATES_PER_CHUNK = 10_000


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key`, assuming rows with the same key are identical."""
    # Group by the string columns too: aggregating them would turn the hash aggregate into a sort aggregate.
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name != key
    ]
    return df.dropDuplicates([key, *string_cols])


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Return all rows, numbering each set of identical rows from 1 in `output_col`.

    Duplicates are collapsed to a count for the shuffle and exploded afterwards. Heavily duplicated
    rows are exploded in chunks across many tasks.
    """
    count = F.col("_count")
    chunk_start = F.col("_first")
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_count"))
    overflow_chunks = (
        counted.where(count > _DUPLICATES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(
                F.sequence(
                    F.lit(_DUPLICATES_PER_CHUNK + 1),
                    count,
                    F.lit(_DUPLICATES_PER_CHUNK),
                )
            ),
        )
        .repartition(get_shuffle_partitions(df), "_first", *df.columns)
    )
    chunks = counted.withColumn("_first", F.lit(1)).union(overflow_chunks)
    row_numbers = F.sequence(
        chunk_start, F.least(chunk_start + _DUPLICATES_PER_CHUNK - 1, count)
    )
    return chunks.select(*df.columns, F.explode(row_numbers).alias(output_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key, ranking nulls lowest.

    Rows that tie on `order_by` must be interchangeable, so end it with a unique tiebreaker.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the latest version of each key, assuming versions are non-null and equal versions are duplicates."""
    agg_exprs = [
        F.max_by(name, version_col).alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*agg_exprs).select(*df.columns)
