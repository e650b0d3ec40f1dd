"""Exact medians for groups of any size. Spark's built-in `median` holds all of a group's values in one buffer."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ordered import with_running_aggregates, total


def counts_and_median(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    value: Column,
    median_col: str,
) -> DataFrame:
    """For each group, count the rows matching each of `conditions` and compute the median `value` as `median_col`.

    The median ignores nulls. For an even number of values, it is the mean of the middle two.
    """
    histogram = (
        df.withColumn("_value", value.cast("double"))
        .groupBy(*keys, "_value")
        .agg(
            F.count("_value").alias("_weight"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    weight = total(F.col("_weight"))
    ranked = with_running_aggregates(
        histogram,
        keys,
        ["_value"],
        before={"_below": weight},
        overall={"_size": weight},
    )

    def value_at(position: Column) -> Column:
        offset = position - F.col("_below")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("_weight")), F.col("_value"))
        )

    median = (
        value_at(F.expr("(_size - 1) div 2")) + value_at(F.expr("_size div 2"))
    ) / 2
    return ranked.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in conditions], median.alias(median_col)
    )
