"""Assign integers to range buckets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<long>` literal from one string, so thousands of values reach Spark in a single call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def bucket_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the ascending `lower_bounds` for the index of the last bound <= `value`, or 0 if none."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(long_array(lower_bounds), index + step) <= value, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)
