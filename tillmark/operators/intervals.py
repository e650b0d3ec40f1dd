"""Resolve overlapping intervals into a timeline by precedence, and run point-in-time joins against it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import month_starts, period_start
from tillmark.operators.frames import union_all
from tillmark.operators.joins import join_lookup
from tillmark.operators.ordered import row_count, with_running_aggregates
from tillmark.storage.workspace import materialize


def build_precedence_timeline(
    intervals: DataFrame, key: str, start: str, end: str, claim: Column
) -> DataFrame:
    """Return the highest `claim` in effect for each key, starting at each interval boundary.

    Intervals are half-open, `[start, end)`, and open-ended if `end` is null. `claim` sets precedence and must
    be unique within a key. The result has the columns `key`, `since`, `until` (the next boundary, or null)
    and `claim`. Gaps that no interval covers have no row.

    Comparing every interval with every boundary would be quadratic for a key with many intervals. Instead,
    as in a segment tree, boundaries are numbered, each interval is split into aligned blocks of size 1, 2,
    4, ..., and each boundary looks up the blocks that contain it. This takes n log n rows for n intervals.
    """
    valid_intervals = intervals.where(
        F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))
    )
    endpoints = valid_intervals.select(
        key, claim.alias("claim"), F.explode(F.array(start, end)).alias("since")
    )
    ordered = with_running_aggregates(
        endpoints,
        [key],
        [F.asc_nulls_last("since"), "claim"],
        {"position": row_count()},
    )
    numbered = materialize(ordered.withColumn("position", F.col("position") + 1))

    spans = numbered.groupBy(key, "claim").agg(
        F.min("position").alias("low"), F.max("position").alias("high")
    )
    max_per_block = (
        _split_into_aligned_blocks(spans)
        .groupBy(key, "level", "block")
        .agg(F.max("claim").alias("claim"))
    )

    # When endpoints share a timestamp, the last position reflects the state after all of them.
    boundaries = (
        numbered.where(F.col("since").isNotNull())
        .groupBy(key, "since")
        .agg(
            F.max("position").alias("position"),
            (F.min("position") - 1).alias("follows"),
        )
    )
    boundary_levels = boundaries.withColumn("level", _explode_block_levels("position"))
    boundary_blocks = boundary_levels.withColumn(
        "block", F.expr("shiftright(position, level)")
    )
    claims = join_lookup(
        boundary_blocks, max_per_block, [key, "level", "block"]
    ).select(key, "position", "since", "claim")
    end_times = boundaries.selectExpr(key, "follows AS position", "since AS until")
    grouped = union_all([claims, end_times]).groupBy(key, "position")
    timeline = grouped.agg(
        *[F.max(name).alias(name) for name in ("since", "until", "claim")]
    )
    return timeline.where("claim IS NOT NULL").drop("position")


def point_in_time_join(
    events: DataFrame,
    timeline: DataFrame,
    key: str,
    time_col: str,
    expected_range: tuple[date, date],
) -> DataFrame:
    """Left join each event to the timeline row in effect at its time, adding that row's attribute columns.

    The timeline is bucketed by month, so an event is compared only with rows for its own key and month. Dates
    outside `expected_range` are clamped to the first or last bucket, so outliers cannot inflate the row count.
    """
    min_date, max_date = map(F.lit, expected_range)

    def to_month_bucket(timestamp: Column | str) -> Column:
        return period_start(
            F.greatest(F.least(period_start(timestamp, "day"), max_date), min_date),
            "month",
        )

    months = F.explode(month_starts(to_month_bucket("since"), to_month_bucket("until")))
    monthly_timeline = timeline.withColumnRenamed(key, "_key").withColumn(
        "_month", months
    )
    # Null-safe keys give the join its own shuffles, which lets AQE split skewed partitions.
    join_conditions = [
        F.col(key).eqNullSafe(F.col("_key")),
        to_month_bucket(time_col).eqNullSafe(F.col("_month")),
        (F.col(time_col) >= F.col("since"))
        & (F.isnull("until") | (F.col(time_col) < F.col("until"))),
    ]
    return events.join(monthly_timeline, join_conditions, "left").drop(
        "_key", "_month", "since", "until"
    )


def _split_into_aligned_blocks(spans: DataFrame) -> DataFrame:
    """Cover the positions in `[low, high)` with the first and last fully contained block of each size."""
    return (
        spans.withColumn("level", _explode_block_levels("high"))
        .withColumn("first", F.expr("shiftright(low - 1, level) + 1"))
        .withColumn("last", F.expr("shiftright(high, level) - 1"))
        .where("first <= last")
        .withColumn("block", F.explode(F.array_distinct(F.array("first", "last"))))
    )


def _explode_block_levels(position_col: str) -> Column:
    """Emit one row per block size up to the position. Positions start at 1, so no larger block is fully covered."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(position_col)) - 1))
