"""Streaming aggregations. Spark's state store holds the groups, and changed groups are upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import MODELS, SUPPORT_LOAD
from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.marts import support_load
from tillmark.staging.accounts import stage_health_scores
from tillmark.staging.support import stage_tickets
from tillmark.storage.merge import KeyedTable
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import checkpoint, resolve_target
from tillmark.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    upsert_streaming_aggregate,
    run_stream,
)

_HEALTH_COLUMNS = (
    "health_score",
    "health_band",
    "churn_risk_score",
    "is_sleeping",
    "is_high_churn_risk",
    "shows_login_decline",
)


def stream_latest_health(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain the latest health snapshot for each org. A late-arriving older snapshot never overwrites it."""
    latest_df = (
        stage_health_scores(
            pace.read(spark, source, "customer_health_scores"), settings
        )
        .where("org_id IS NOT NULL")
        .groupBy("org_id")
        .agg(
            F.max(F.struct("score_date", "health_score_id", *_HEALTH_COLUMNS)).alias(
                "latest"
            ),
            F.count("*").alias("snapshots_seen"),
        )
        .select("org_id", "latest.*", "snapshots_seen")
        .select(
            "org_id",
            "health_score_id",
            "score_date",
            *_HEALTH_COLUMNS,
            "snapshots_seen",
        )
    )
    health_table = KeyedTable(
        latest_df, f"{resolve_target(spark, target)}/latest_health", "org_id"
    )
    run_stream(
        latest_df,
        health_table.table,
        lambda changes_df, _: health_table.merge(checkpoint(changes_df)),
        pace,
    )
    return health_table.read()


def stream_support_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the weekly support mart as tickets arrive. A late-arriving ticket updates the week it belongs to."""
    tickets_df = stage_tickets(pace.read(spark, source, "support_tickets"), settings)
    path = f"{resolve_target(spark, target)}/live_support_tickets_by_feature_week"
    table = StoredTable(spark, path, MODELS[SUPPORT_LOAD].layout)
    return upsert_streaming_aggregate(
        support_load.support_load(tickets_df, settings),
        table,
        support_load.SUPPORT_GRAIN,
        pace,
    )
