"""Builds with data quality gates: a model is built only if its inputs passed their error-severity checks."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import (
    MART,
    MODELS,
    STAGING,
    Model,
    group_by_dependency_level,
    with_dependents,
)
from tillmark.concurrency import run_concurrently
from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.marts.tables import write_mart, use_stored_inputs
from tillmark.operators.frames import create_local_df
from tillmark.plans.controls import compute_control_totals
from tillmark.quality.checks import (
    ERROR,
    PASS,
    REPORT_SCHEMA,
    WARN,
    AnyCheck,
    run_checks_with_row_counts,
    run_checks,
)
from tillmark.quality.quarantine import with_clean_feeds, validate_feeds
from tillmark.quality.suites import get_checks_for
from tillmark.sources.reader import Source, open_sources
from tillmark.sources.schemas import SOURCE_COLUMNS
from tillmark.staging.views import publish_temp_view
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import resolve_target
from tillmark.warehouse import Warehouse

SKIPPED = "skipped"


def daily_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the sources, publish the staging views, and rebuild and validate the marts.

    A model is skipped if an input failed an error-severity check or was itself skipped; its existing
    table is left unchanged. Rows are never dropped to make a check pass. Returns one status row per model
    and writes the results of all executed checks to `check_results` in the target.
    """
    warehouse = Warehouse(spark, source, as_of, settings)
    status_df = build_models(
        warehouse, list(MODELS.values()), resolve_target(spark, target), SOURCE_COLUMNS
    )
    return status_df.drop("control_total")


def build_from_clean_feeds(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine invalid rows from the fact feeds, then run the daily build.

    This prevents redelivered rows and superseded payment versions from blocking a model or inflating a mart.
    """
    sources = open_sources(spark, source)
    target = resolve_target(spark, target)
    validate_feeds(spark, sources, target)
    warehouse = Warehouse(spark, with_clean_feeds(sources, target), as_of, settings)
    return build_models(warehouse, list(MODELS.values()), target, SOURCE_COLUMNS)


def rebuild_changed_models(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    changed: Sequence[str] = ("stg_subscriptions", "stg_support_tickets"),
    production: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and validate the changed models and their dependents to test a change before merging.

    All other models are read without validation and never written. Unselected marts are read from
    `production` if it is given, and computed from the sources otherwise.
    """
    warehouse = Warehouse(spark, source, as_of, settings)
    selected = with_dependents(changed)
    target = resolve_target(spark, target)
    if production:
        if target.rstrip("/") == str(production).rstrip("/"):
            raise ValueError("a trial build needs a target apart from production")
        use_stored_inputs(warehouse, selected, production)
    return build_models(warehouse, selected, target).select(
        "model",
        F.col("model").isin(list(changed)).alias("changed"),
        "status",
        "row_count",
        "failed_checks",
    )


def check_results(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of check results from the latest build in `target`."""
    return StoredTable(spark, f"{target}/check_results")


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    target: str,
    checked_sources: Collection[str] = (),
) -> DataFrame:
    """Build `models` subject to their data quality gates and return one status row per model."""
    spark = warehouse.spark
    # Open all sources up front so that an invalid schema fails the job before anything is written.
    warehouse.open_together(checked_sources)
    source_dfs = {name: warehouse[name] for name in checked_sources}
    # Staging models preserve every row, so one scan of each source also validates and counts its model.
    staging_names = [model.name for model in models if model.layer == STAGING]
    push_down = partial(_push_check_to_source, warehouse)
    prebuild_results, row_counts = run_checks_with_row_counts(
        spark,
        warehouse,
        get_checks_for([*source_dfs, *staging_names]),
        staging_names,
        push_down,
    )
    results = [result for result in prebuild_results if result.table_name in source_dfs]

    def build_model(model: Model) -> None:
        if model.layer == MART:
            write_mart(warehouse, model.name, target)
        else:
            publish_temp_view(warehouse, model.name)

    skipped: set[str] = set()
    for level in group_by_dependency_level(models):
        blocked = skipped | {
            result.table_name for result in results if result.status == ERROR
        }
        skipped |= {model.name for model in level if blocked.intersection(model.inputs)}
        ready = [model for model in level if model.name not in skipped]
        run_concurrently(spark, build_model, ready)
        built = {model.name for model in ready}
        results += [result for result in prebuild_results if result.table_name in built]
        results += run_checks(
            spark, warehouse, get_checks_for(built.difference(staging_names))
        ).collect()
    check_results(spark, target).replace(
        create_local_df(spark, results, REPORT_SCHEMA).coalesce(1)
    )

    status_df = create_local_df(
        spark,
        [
            (
                model.name,
                model.layer,
                *_get_model_status(model.name, skipped, results),
                row_counts.get(model.name),
            )
            for model in models
        ],
        "model string, layer string, status string, failed_checks bigint, staged_rows bigint",
    )
    control_totals_df = compute_control_totals(
        warehouse,
        [
            model
            for model in models
            if model.layer == MART and model.name not in skipped
        ],
    )
    row_count = F.when(
        F.col("status") != SKIPPED, F.coalesce("staged_rows", "row_count")
    )
    return status_df.join(control_totals_df, "model", "left").select(
        "model",
        "layer",
        "status",
        row_count.alias("row_count"),
        "failed_checks",
        "control_total",
    )


def _push_check_to_source(warehouse: Warehouse, check: AnyCheck) -> AnyCheck:
    """Push a staging model's check down to its source if the checked column passes through unchanged."""
    model = MODELS.get(check.table)
    if model is None or model.layer != STAGING:
        return check
    (source,) = model.inputs
    # The first column of every model is its ID.
    column = "id" if check.column == warehouse[model.name].columns[0] else check.column
    passthrough_columns = {
        "*",
        *(
            name
            for name, column_type in SOURCE_COLUMNS[source].items()
            if not column_type.as_text
        ),
    }
    return (
        replace(check, table=source, column=column)
        if column in passthrough_columns
        else check
    )


def _get_model_status(
    model_name: str, skipped: set[str], results: list[Row]
) -> tuple[str, int | None]:
    """Return a model's status and the number of its own checks that failed."""
    if model_name in skipped:
        return SKIPPED, None
    failed_statuses = [
        result.status
        for result in results
        if result.table_name == model_name and result.status != PASS
    ]
    return next(
        (severity for severity in (ERROR, WARN) if severity in failed_statuses), PASS
    ), len(failed_statuses)
