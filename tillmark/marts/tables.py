"""Jobs that each rebuild one mart from the raw sources and return the materialized table."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark import catalog
from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.descriptions import build_documented_view
from tillmark.sources.reader import Source
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import resolve_target
from tillmark.warehouse import Warehouse

# Table property holding the inclusive high-water mark of the card feed's `loaded_at`.
LOADED_THROUGH = "loaded_through"


def mart_table(spark: SparkSession, target: str, name: str) -> StoredTable:
    """Return the `StoredTable` for a mart in the `target` directory."""
    return StoredTable(spark, f"{target}/{name}", catalog.MODELS[name].layout)


def read_mart(warehouse: Warehouse, name: str, target: str | None) -> DataFrame:
    """Read a mart from `target`, or compute it from the sources if no target is given."""
    return (
        mart_table(warehouse.spark, target, name).read() if target else warehouse[name]
    )


def write_mart(
    warehouse: Warehouse, name: str, target: str | None, **properties: Any
) -> DataFrame:
    """Overwrite a mart's table. Models built on `warehouse` afterwards read the materialized data."""
    table = mart_table(warehouse.spark, resolve_target(warehouse.spark, target), name)
    df = warehouse.derive(name)
    if name == catalog.CARD_INTERCHANGE:
        # Incremental refreshes between full builds resume from this high-water mark.
        max_loaded_at = (
            warehouse["stg_card_transactions"].selectExpr("max(loaded_at)").first()[0]
        )
        properties[LOADED_THROUGH] = (max_loaded_at or datetime.min).isoformat()
    table.replace(df, **properties)
    warehouse[name] = table.read()
    return warehouse[name]


def use_stored_inputs(
    warehouse: Warehouse, models: Sequence[catalog.Model], target: str
) -> None:
    """Configure `warehouse` to read upstream marts that are not in `models` from their tables in `target`."""
    unselected_marts = {
        model.name
        for model in catalog.get_models_by_tag(catalog.MART)
        if model not in models
    }
    for name in unselected_marts.intersection(
        dependency for model in models for dependency in model.inputs
    ):
        warehouse[name] = mart_table(warehouse.spark, target, name).read()


def publish_marts(spark: SparkSession, target: str, database: str) -> None:
    """Publish the marts in `target` as documented views that reflect all subsequent builds."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    for model in catalog.get_models_by_tag(catalog.MART):
        table = mart_table(spark, target, model.name)
        if table.exists():
            table.publish(
                build_documented_view(database, model.name, table.read().columns)
            )


def mart_org_summary(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the mart of customer orgs with plan, partner, industry, current subscription and latest health score."""
    return write_mart(
        Warehouse(spark, source, as_of, settings), catalog.ORG_SUMMARY, target
    )


def mart_campaign_cohort_churn(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the mart of last-touch orgs, early churn, mean revenue and acquisition cost by campaign."""
    return write_mart(
        Warehouse(spark, source, settings=settings), catalog.CAMPAIGN_CHURN, target
    )


def mart_activation_funnel(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the mart tracking each org from registration through KYC checks to its first completed payment."""
    return write_mart(
        Warehouse(spark, source, as_of, settings), catalog.ACTIVATION_FUNNEL, target
    )


def mart_card_interchange_by_processor_month(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the mart of monthly card volume, interchange and declines by processor, category, plan and partner."""
    return write_mart(
        Warehouse(spark, source, settings=settings), catalog.CARD_INTERCHANGE, target
    )


def mart_chargeback_rate_by_industry_month(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the mart of monthly chargeback losses and rates versus baseline, by industry."""
    return write_mart(
        Warehouse(spark, source, settings=settings), catalog.CHARGEBACK_RATE, target
    )


def mart_support_tickets_by_feature_week(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the mart of weekly ticket volume, SLA performance and CSAT by feature area, priority and channel."""
    return write_mart(
        Warehouse(spark, source, settings=settings), catalog.SUPPORT_LOAD, target
    )
