"""History features computed over each key's preceding events, for several columns at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmark.operators.frames import union_all
from tillmark.operators.ordered import (
    SLICE,
    MergeableAggregate,
    get_slice_boundary_groups,
    min_aggregate,
    assign_range_slices,
    total,
)


def with_history_features(
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    aggregates: Mapping[str, MergeableAggregate],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Add `aggregates` over the preceding events with the same key, plus four features per tracked column.

    `<col>_events` counts the preceding events where the column is non-null, and `<col>_values` counts
    their distinct values. `<col>_uses` counts those with the current event's value, and `<col>_since`
    is the time of the first of them. Events with a null time sort last.

    Events are range-partitioned into slices, so a skewed key is spread across tasks. Each slice receives a
    few carry-in rows that summarize the key's earlier slices, and all windows share a single shuffle.
    """
    non_null = {col: F.col(col).isNotNull().cast("long") for col in tracked_cols}
    key_aggs = {
        **aggregates,
        **{f"{col}_events": total(non_null[col]) for col in tracked_cols},
    }
    value_aggs = {
        col: {
            f"{col}_uses": total(non_null[col]),
            f"{col}_since": min_aggregate(F.col(time_col)),
        }
        for col in tracked_cols
    }
    aggs_by_scope = {(): key_aggs} | {(col,): aggs for col, aggs in value_aggs.items()}

    order_by = [F.asc_nulls_last(time_col), F.col(id_col)]
    agg_inputs = {
        name: agg.value for aggs in aggs_by_scope.values() for name, agg in aggs.items()
    }
    sliced = assign_range_slices(events, [key], order_by).withColumns(agg_inputs)
    carry_ins = _build_carry_in_rows(
        get_slice_boundary_groups(sliced, [key]), key, tracked_cols, aggs_by_scope
    )
    combined = union_all(
        [sliced.withColumn("_real", F.lit(True)), *carry_ins]
    ).repartition(SLICE, key)

    def history_window(*scope: str) -> WindowSpec:
        return _preceding_rows(
            Window.partitionBy(SLICE, key, *scope).orderBy(
                F.asc_nulls_first("_real"), *order_by
            )
        )

    def count_new_values(col: str) -> Column:
        is_first_use = F.col("_real") & (F.zeroifnull(f"{col}_uses") == 0)
        return F.coalesce(f"{col}_values", F.when(is_first_use, non_null[col]))

    running_aggs = {
        name: agg.merge(
            F.lit(None), agg.aggregate(F.col(name)).over(history_window(*scope))
        )
        for scope, aggs in aggs_by_scope.items()
        for name, agg in aggs.items()
    }
    distinct_counts = {
        f"{col}_values": F.zeroifnull(
            F.sum(count_new_values(col)).over(history_window())
        )
        for col in tracked_cols
    }
    return (
        combined.withColumns(running_aggs)
        .withColumns(distinct_counts)
        .where("_real")
        .select(*events.columns, *running_aggs, *distinct_counts)
    )


def _build_carry_in_rows(
    boundary_rows: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    aggs_by_scope: Mapping[tuple[str, ...], Mapping[str, MergeableAggregate]],
) -> list[DataFrame]:
    """For each key and slice, summarize earlier slices as per-key and per-value aggregates and distinct counts."""
    scope_expr = F.coalesce(
        *[F.when(F.grouping(col) == 0, col) for col in tracked_cols], F.lit("")
    )
    agg_exprs = [
        agg.aggregate(F.col(name)).alias(name)
        for aggs in aggs_by_scope.values()
        for name, agg in aggs.items()
    ]
    per_slice = boundary_rows.groupingSets(
        [[SLICE, key, *scope] for scope in aggs_by_scope], SLICE, key, *tracked_cols
    ).agg(scope_expr.alias("_scope"), *agg_exprs)
    scope_window = _preceding_rows(
        Window.partitionBy(key, "_scope", *tracked_cols).orderBy(SLICE)
    )
    carry_ins = per_slice.withColumns(
        {
            name: F.when(
                F.col("_scope") == "".join(scope),
                agg.aggregate(F.col(name)).over(scope_window),
            )
            for scope, aggs in aggs_by_scope.items()
            for name, agg in aggs.items()
        }
    )
    new_value_counts = [
        F.count_if(F.expr(f"{col} IS NOT NULL AND {col}_uses IS NULL")).alias(col)
        for col in tracked_cols
    ]
    key_window = _preceding_rows(Window.partitionBy(key).orderBy(SLICE))
    distinct_counts = [
        F.sum(col).over(key_window).alias(f"{col}_values") for col in tracked_cols
    ]
    return [
        carry_ins,
        carry_ins.groupBy(SLICE, key)
        .agg(*new_value_counts)
        .select(SLICE, key, *distinct_counts),
    ]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
