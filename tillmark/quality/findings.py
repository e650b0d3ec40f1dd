"""Data quality jobs that report the status of each check and the rows and values that fail it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import (
    CAMPAIGN_CHURN,
    CHARGEBACK_RATE,
    MART,
    Model,
    group_by_dependency_level,
    get_models_by_tag,
)
from tillmark.concurrency import run_concurrently
from tillmark.marts.tables import read_mart
from tillmark.operators.frames import union_all
from tillmark.quality.assertions import chargeback_ramp, cohort_churn_lift
from tillmark.quality.checks import (
    AcceptedValues,
    Check,
    NonNegative,
    NotNull,
    Unique,
    run_checks,
)
from tillmark.quality.quarantine import FEEDS
from tillmark.quality.suites import MART_CHECKS, SOURCE_CHECKS, STAGING_CHECKS
from tillmark.sources.reader import Source
from tillmark.storage.workspace import materialize
from tillmark.warehouse import Warehouse

FEED_KEY_CHECKS = tuple(Unique(feed, "id") for feed in FEEDS)
NOT_NULL_CHECKS = tuple(
    check
    for check in SOURCE_CHECKS
    if isinstance(check, NotNull) and check.column != "id"
)
ACCEPTED_VALUES_CHECKS = tuple(
    check for check in SOURCE_CHECKS if isinstance(check, AcceptedValues)
)
NON_NEGATIVE_CHECKS = (
    NonNegative("payments", "amount_usd"),
    NonNegative("card_transactions", "amount_usd"),
    NonNegative("chargebacks", "dispute_amount"),
    NonNegative("subscriptions", "mrr_usd"),
    NonNegative("support_tickets", "time_to_resolution_seconds"),
)


def quality_report_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return the failure count and status of every declared check on the raw sources."""
    return run_checks(
        spark, _warehouse_for_checks(spark, source, SOURCE_CHECKS), SOURCE_CHECKS
    )


def quality_report_staging(spark: SparkSession, source: Source) -> DataFrame:
    """Return the failure count and status of every declared check on the staging models."""
    return run_checks(
        spark, _warehouse_for_checks(spark, source, STAGING_CHECKS), STAGING_CHECKS
    )


def quality_report_marts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the failure count and status of every check and business assertion on the marts.

    If `target` is given, the marts stored there are checked and no source is read. Otherwise, each mart
    is first materialized once, without quality gates.
    """
    models = [
        model
        for model in get_models_by_tag(MART)
        if any(check.table == model.name for check in MART_CHECKS)
    ]
    warehouse = Warehouse(spark, source)

    def load_mart(model: Model) -> None:
        mart = read_mart(warehouse, model.name, target)
        warehouse[model.name] = mart if target else materialize(mart)

    for level in group_by_dependency_level(models):
        run_concurrently(spark, load_mart, level)
    return run_checks(spark, warehouse, MART_CHECKS)


def check_unique(
    spark: SparkSession, source: Source, checks: Sequence[Unique] = FEED_KEY_CHECKS
) -> DataFrame:
    """Return duplicate key values and their row counts."""
    warehouse = _warehouse_for_checks(spark, source, checks)
    return union_all(
        check.violations(warehouse[check.table]).select(
            F.lit(check.table).alias("table_name"),
            F.col(check.column).alias("id"),
            "n_records",
        )
        for check in checks
    )


def check_not_null(
    spark: SparkSession, source: Source, checks: Sequence[NotNull] = NOT_NULL_CHECKS
) -> DataFrame:
    """Return the id of every row with a null in a required column."""
    warehouse = _warehouse_for_checks(spark, source, checks)
    return union_all(
        check.violations(warehouse[check.table]).select(
            *_check_label_columns(check), _row_id(warehouse[check.table])
        )
        for check in checks
    )


def check_accepted_values(
    spark: SparkSession,
    source: Source,
    checks: Sequence[AcceptedValues] = ACCEPTED_VALUES_CHECKS,
) -> DataFrame:
    """Return unexpected values in status and type columns, with their row counts."""
    warehouse = _warehouse_for_checks(spark, source, checks)
    return union_all(
        check.violations(warehouse[check.table]).select(
            *_check_label_columns(check),
            F.col(check.column).cast("string").alias("bad_value"),
            "n_records",
        )
        for check in checks
    )


def check_non_negative(
    spark: SparkSession,
    source: Source,
    checks: Sequence[NonNegative] = NON_NEGATIVE_CHECKS,
) -> DataFrame:
    """Return the id and value of every row with a negative amount or duration."""
    warehouse = _warehouse_for_checks(spark, source, checks)
    return union_all(
        check.violations(warehouse[check.table]).select(
            *_check_label_columns(check),
            _row_id(warehouse[check.table]),
            F.col(check.column).cast("double").alias("bad_value"),
        )
        for check in checks
    )


def check_cohort_churn_lift(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compare the bad-fit campaign's early churn with other campaigns and report whether it is elevated."""
    return cohort_churn_lift(
        read_mart(Warehouse(spark, source), CAMPAIGN_CHURN, target)
    )


def check_chargeback_ramp(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compare the focus industry's chargeback rate across two half-years and report whether it increased."""
    return chargeback_ramp(read_mart(Warehouse(spark, source), CHARGEBACK_RATE, target))


def _warehouse_for_checks(
    spark: SparkSession, source: Source, checks: Sequence[Check]
) -> Warehouse:
    warehouse = Warehouse(spark, source)
    warehouse.open_together(check.table for check in checks)
    return warehouse


def _check_label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
    ]


def _row_id(df: DataFrame) -> Column:
    """Return the id column, which is the first column of every source and model."""
    return F.col(df.columns[0]).alias("id")
