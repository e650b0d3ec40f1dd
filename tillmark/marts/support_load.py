"""Support load mart: weekly ticket volume, SLA performance and CSAT."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import exact_mean
from tillmark.functions.keys import surrogate_key
from tillmark.sources.conform import parse_column

SUPPORT_GRAIN = (
    "ticket_week",
    "feature_area",
    "category",
    "sub_category",
    "priority",
    "channel",
)

# Maps each count column to the ticket flag it counts.
_FLAG_COUNTS = {
    "resolved_count": "is_resolved",
    "sla_breached_count": "sla_breached",
    "negative_sentiment_count": "is_negative",
    "escalated_count": "escalated",
    "spike_window_ticket_count": "is_v418_spike_ticket",
}


def support_load(
    tickets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate tickets by week, feature area, category, sub-category, priority and channel.

    Uses a single aggregation, so it works on both batch and streaming DataFrames.
    """
    seconds = F.col("time_to_resolution_seconds").cast("double")
    return (
        tickets.withColumn("csat", parse_column(tickets, "csat_score", DoubleType()))
        .groupBy(*SUPPORT_GRAIN)
        .agg(
            F.count("*").alias("ticket_count"),
            *[F.count_if(flag).alias(name) for name, flag in _FLAG_COUNTS.items()],
            F.round(F.try_divide(F.sum(seconds), F.count(seconds) * 3600), 2).alias(
                "avg_hours_to_resolve"
            ),
            F.round(exact_mean("csat"), 2).alias("avg_csat"),
            F.count_if(
                F.col("linked_release_id") == settings.incident_release_id
            ).alias("linked_to_v418"),
        )
        .select(
            surrogate_key(*SUPPORT_GRAIN).alias("feature_week_key"),
            "*",
            F.col("ticket_week")
            .between(*settings.incident_weeks)
            .alias("in_spike_window"),
        )
    )
