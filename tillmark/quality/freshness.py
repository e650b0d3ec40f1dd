"""Freshness checks for the source feeds."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.dates import elapsed, timestamp_literal
from tillmark.operators.frames import create_local_df, union_all
from tillmark.quality.checks import ERROR, PASS, WARN
from tillmark.sources.conform import parse_column
from tillmark.sources.reader import Source, Sources, open_sources

# Timestamp columns for each feed; the first non-null value is used. Feeds without a load
# timestamp use event time instead.
FRESHNESS_COLUMNS = {
    "card_transactions": ("loaded_at",),
    "chargebacks": ("loaded_at",),
    "payments": ("loaded_at",),
    "billing_payments": ("loaded_at",),
    "kyc_kyb_check_steps": ("completed_at", "started_at"),
    "sanctions_screenings": ("screened_at",),
    "org_records": ("touchpoint_at", "created_at"),
}


def feed_freshness(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    warn_after_hours: float = 12,
    error_after_hours: float = 36,
    baseline_days: int = 28,
) -> DataFrame:
    """Report each feed's freshness at `as_of`: its latest timestamp and last-day row count versus baseline.

    A stale feed passes every column check, so the build would publish outdated figures as current.
    `clock` lists the timestamp columns used. Older history is scanned only for feeds without recent rows.
    """
    sources = open_sources(spark, source)
    timestamp = F.col("time")
    in_last_day = timestamp > timestamp_literal(as_of - timedelta(days=1))
    recent_stats = (
        _read_feed_timestamps(sources, FRESHNESS_COLUMNS, as_of)
        .where(timestamp > timestamp_literal(as_of - timedelta(days=baseline_days + 1)))
        .groupBy("source_name")
        .agg(
            F.max(timestamp).alias("last_seen_at"),
            F.count_if(in_last_day).alias("rows_last_day"),
            (F.count_if(~in_last_day) / baseline_days).alias("usual_rows_per_day"),
        )
    )
    active_feed_rows = recent_stats.collect()
    stats_dfs = [create_local_df(spark, active_feed_rows, recent_stats.schema.toDDL())]
    if inactive_feeds := FRESHNESS_COLUMNS.keys() - {
        row.source_name for row in active_feed_rows
    }:
        stats_dfs.append(
            _read_feed_timestamps(sources, inactive_feeds, as_of)
            .groupBy("source_name")
            .agg(F.max(timestamp).alias("last_seen_at"))
        )

    feeds = [
        (feed, " or ".join(columns)) for feed, columns in FRESHNESS_COLUMNS.items()
    ]
    lag_hours = elapsed("last_seen_at", timestamp_literal(as_of), "hour")
    status = (
        F.when(lag_hours <= warn_after_hours, PASS)
        .when(lag_hours <= error_after_hours, WARN)
        .otherwise(ERROR)
    )
    return (
        create_local_df(spark, feeds, "source_name string, clock string")
        .join(union_all(stats_dfs), "source_name", "left")
        .fillna(0)
        .withColumns({"hours_silent": lag_hours, "status": status})
    )


def _read_feed_timestamps(
    sources: Sources, feeds: Iterable[str], as_of: datetime
) -> DataFrame:
    def read_timestamps(feed: str) -> DataFrame:
        df = sources.read_table(feed)
        timestamp = F.coalesce(
            *[
                parse_column(df, column, TimestampNTZType())
                for column in FRESHNESS_COLUMNS[feed]
            ]
        )
        return df.select(F.lit(feed).alias("source_name"), timestamp.alias("time"))

    return union_all(map(read_timestamps, feeds)).where(
        F.col("time") <= timestamp_literal(as_of)
    )
