"""Jobs that publish staging models as views for SQL users. No data is materialized."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.catalog import STAGING, Model, get_models_by_tag
from tillmark.concurrency import run_concurrently
from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.descriptions import build_documented_view
from tillmark.operators.frames import create_local_df, union_all
from tillmark.sources.reader import Source, Sources
from tillmark.storage.views import projection_as_sql
from tillmark.warehouse import Warehouse


def publish_temp_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Register a model as a temporary view, without the `loaded_at` metadata column, and return the view."""
    warehouse[name].drop("loaded_at").createOrReplaceTempView(name)
    return warehouse.spark.table(name)


def publish_persistent_views(
    sources: Sources,
    database: str,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Create a documented catalog view for each staging model. Without `as_of`, the views use the current time."""
    if sources.name_in_sql is None:
        raise ValueError(
            "lasting views need raw tables that lie in a folder or in the catalog"
        )
    spark = sources.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )

    def publish_model(model: Model) -> None:
        relation = sources.name_in_sql(*model.inputs)
        empty_raw_df = create_local_df(
            spark, [], spark.sql(f"SELECT * FROM {relation}").schema.toDDL()
        )
        staged_df = model.apply([empty_raw_df], as_of=as_of, settings=settings).drop(
            "loaded_at"
        )
        view = build_documented_view(database, model.name, staged_df.columns)
        view.define(
            spark, staged_df.columns, projection_as_sql(staged_df, relation), relation
        )

    run_concurrently(spark, publish_model, get_models_by_tag(STAGING))


def publish_staging_views(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish all ten staging models as temporary views and return each view's column and row counts."""
    warehouse = Warehouse(spark, source, as_of, settings)
    names = [model.name for model in get_models_by_tag(STAGING)]
    views = run_concurrently(
        spark, lambda name: publish_temp_view(warehouse, name), names
    )
    return union_all(
        view.selectExpr(
            f"'{name}' AS view_name",
            f"{len(view.columns)}L AS column_count",
            "count(*) AS row_count",
        )
        for name, view in zip(names, views, strict=True)
    )


def stg_organizations(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish typed organizations with customer, status, tenure and campaign flags."""
    return publish_temp_view(
        Warehouse(spark, source, as_of, settings), "stg_organizations"
    )


def stg_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Publish typed payment versions with gross profit, status flags, completion time and calendar buckets."""
    return publish_temp_view(Warehouse(spark, source), "stg_payments")


def stg_card_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Publish typed card transactions with sale, outcome and holiday-season flags and calendar buckets."""
    return publish_temp_view(Warehouse(spark, source), "stg_card_transactions")


def stg_chargebacks(spark: SparkSession, source: Source) -> DataFrame:
    """Publish typed chargebacks with outcome flags and the month received."""
    return publish_temp_view(Warehouse(spark, source), "stg_chargebacks")


def stg_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Publish typed subscriptions with active, migrated and grandfathered flags."""
    return publish_temp_view(Warehouse(spark, source), "stg_subscriptions")


def stg_customer_health_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish typed weekly health snapshots with red-band, sleeping, high-churn-risk and login-decline flags."""
    return publish_temp_view(
        Warehouse(spark, source, settings=settings), "stg_customer_health_scores"
    )


def stg_kyc_check_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Publish typed KYC check steps with pass flags and the step order."""
    return publish_temp_view(Warehouse(spark, source), "stg_kyc_check_steps")


def stg_sanctions_screenings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish typed sanctions screenings with flags for outcomes, delays and the noisy list version."""
    return publish_temp_view(
        Warehouse(spark, source, settings=settings), "stg_sanctions_screenings"
    )


def stg_support_tickets(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish typed support tickets with resolution, sentiment and incident flags and calendar buckets."""
    return publish_temp_view(
        Warehouse(spark, source, settings=settings), "stg_support_tickets"
    )


def stg_marketing_campaigns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish typed campaigns with their self-reported early churn rate and the bad-fit flag."""
    return publish_temp_view(
        Warehouse(spark, source, settings=settings), "stg_marketing_campaigns"
    )
