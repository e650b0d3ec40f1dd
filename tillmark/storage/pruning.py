"""Data skipping: read only the parts of a sorted table that are relevant to a batch."""

from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 4096
_MAX_RANGES = 32


def build_pruning_predicate(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate matching all non-null values of an integer column in `batch_df`, with few false positives.

    It consists of a bounded number of ranges that exclude the widest gaps. Unlike a join, it is pushed down
    to the scan, which skips files and pages outside those ranges. `batch_df` is read twice.
    """
    value = F.col(column)
    bound_aggs = (F.min(column).alias("low"), F.max(column).alias("high"))
    low, high = batch_df.agg(*bound_aggs).first()
    if low is None:
        return F.lit(False)
    bucket = F.floor((value.cast("double") - low) * (_NUM_BUCKETS / (high - low + 1)))
    bounds = sorted(
        batch_df.where(value.isNotNull()).groupBy(bucket).agg(*bound_aggs).collect()
    )
    split_indices = nlargest(
        _MAX_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i].low - bounds[i - 1].high,
    )
    ranges = pairwise([0, *sorted(split_indices), len(bounds)])
    return reduce(
        or_,
        (
            value.between(bounds[start].low, bounds[end - 1].high)
            for start, end in ranges
        ),
    )
