"""Bounded sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by a hash of `key`, so the result is independent of partitioning.

    A prefilter keeps about `2 * max_rows` rows, so neither the shuffle nor the final task grows with the input.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return (
        df.where(bucket < 2 * max_rows)
        .distinct()
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )
