"""Gap filling and trailing windows for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmark.operators.joins import join_lookup


def min_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's minimum over the whole table as a scalar subquery."""
    return df.select(F.min(column)).scalar()


def latest(df: DataFrame, column: str) -> Column:
    """Return a column's maximum over the whole table as a scalar subquery."""
    return df.select(F.max(column)).scalar()


def fill_gaps(
    totals: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start: Column,
    end: Column,
    step: str = "1 day",
) -> DataFrame:
    """Return one row per key and period from `start` to `end`, zero-filling periods missing from `totals`.

    `totals` is read more than once, so checkpoint it if it is expensive. The bounds may reference the keys.
    """
    distinct_keys = totals.select(*keys, F.lit(True).alias("_exists")).distinct()
    date_spine = (
        distinct_keys.select(*keys, start.alias("_first"), end.alias("_last"))
        .where("_first <= _last")
        .select(
            *keys,
            F.explode(F.sequence("_first", "_last", F.expr(f"INTERVAL {step}"))).alias(
                period_col
            ),
        )
    )
    measures = [name for name in totals.columns if name not in date_spine.columns]
    return join_lookup(date_spine, totals, [*keys, period_col], "left").fillna(
        0, measures
    )


def trailing_days_window(
    keys: Sequence[str], date_col: str, days: int, lag: int = 0
) -> WindowSpec:
    """Return a window of `days` calendar days that ends `lag` days before each row's date.

    Use it on daily aggregates, so that each window partition has at most one row per day.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - days - lag, -lag)
    )
