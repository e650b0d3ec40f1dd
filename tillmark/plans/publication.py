"""Register the staging models and marts in the catalog so that they persist after the job ends."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillmark.catalog import MART, MODELS, STAGING
from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.descriptions import MODEL_DESCRIPTIONS
from tillmark.marts.tables import publish_marts
from tillmark.operators.frames import create_local_df
from tillmark.plans.refresh import refresh_marts
from tillmark.sources.reader import Source, open_sources
from tillmark.staging.views import publish_persistent_views


def publish_sql_catalog(
    spark: SparkSession,
    source: Source,
    target: str,
    staging_schema: str,
    marts_schema: str,
    as_of: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the marts and register all 17 models in the catalog with their descriptions.

    Staging views are not materialized and reflect new source rows immediately. Mart views automatically
    reflect later builds of `target`. Republishing replaces the definitions. If `as_of` is omitted, marts
    use the run time, and the staging view computes tenure at query time.
    """
    sources = open_sources(spark, source)
    refresh_marts(spark, sources, target, as_of or datetime.now(UTC), settings)
    publish_marts(spark, target, marts_schema)
    publish_persistent_views(sources, staging_schema, as_of, settings)
    schema_by_layer = {STAGING: staging_schema, MART: marts_schema}
    catalog_entries = [
        (
            name,
            model.layer,
            f"{schema_by_layer[model.layer]}.{name}",
            MODEL_DESCRIPTIONS[name],
        )
        for name, model in MODELS.items()
    ]
    return create_local_df(
        spark,
        catalog_entries,
        "model string, layer string, view_name string, description string",
    )
