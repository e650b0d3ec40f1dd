"""Running totals, ranks and lags over groups of any size.

A window sends each group to a single task. These operators instead range-partition the rows into
similarly sized slices and scan each slice independently. A group that spans slices receives one
small carry-in row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmark.operators.joins import join_lookup
from tillmark.storage.workspace import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that yields 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def row_count() -> MergeableAggregate:
    """Build a row count aggregate."""
    return total(F.lit(1))


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build a max aggregate that ignores nulls. A struct starting with the sort columns yields the last row."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build a min aggregate that ignores nulls."""
    return MergeableAggregate(value, F.min, F.least)


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition `df` into ordered, similarly sized slices and materialize it with each row's slice ID."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE, F.spark_partition_id()
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group (`before`) and over the whole group (`overall`).

    If `keys` is empty, the whole table is one group. Null keys are grouped like any other value. End
    `order_by` with a unique tiebreaker, because tied rows cannot be split across slices.
    """
    overall = overall or {}
    aggs = {**before, **overall}
    sliced = assign_range_slices(df, keys, order_by)

    # Each slice has at most two carry-in rows, so the broadcast size is bounded by the shuffle partition count.
    per_slice = get_slice_boundary_groups(sliced, keys).groupBy(SLICE, *keys)
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    carry_ins = per_slice.agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    ).select(
        SLICE,
        *keys,
        *[
            agg.aggregate(F.col(name))
            .over(_apply_window_frame(cross_slice_window, name in overall))
            .alias(_carry_column_name(name))
            for name, agg in aggs.items()
        ],
    )

    slice_window = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
    partials = sliced.withColumns(
        {
            name: agg.aggregate(agg.value).over(
                _apply_window_frame(slice_window, name in overall)
            )
            for name, agg in aggs.items()
        }
    )
    return (
        join_lookup(partials, F.broadcast(carry_ins), [SLICE, *keys], "left")
        .withColumns(
            {
                name: agg.merge(F.col(_carry_column_name(name)), F.col(name))
                for name, agg in before.items()
            }
        )
        .withColumns(
            {name: F.coalesce(_carry_column_name(name), name) for name in overall}
        )
        .select(*df.columns, *aggs)
    )


def get_slice_boundary_groups(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each slice's first and last group, the only groups that can span slices."""
    if not keys:
        return sliced
    group_key = F.struct(*keys)
    bounds = sliced.groupBy(SLICE).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    return sliced.join(F.broadcast(bounds), SLICE).where(
        (group_key == F.col("_first")) | (group_key == F.col("_last"))
    )


def _apply_window_frame(window: WindowSpec, full_partition: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing if full_partition else -1
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
