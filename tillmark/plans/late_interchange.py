"""Incrementally refresh the interchange mart between full builds, reading only new card transactions.

The mart stores rounded means, which are not additive, so additive per-merchant totals are kept in a
separate table. A refresh appends the totals of the new rows and re-aggregates the affected months.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import CARD_INTERCHANGE
from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import exact_sum
from tillmark.functions.conditions import is_in_null_safe
from tillmark.functions.dates import timestamp_literal
from tillmark.marts.card_interchange import merchant_sale_totals, roll_up_interchange
from tillmark.marts.tables import LOADED_THROUGH, mart_table
from tillmark.operators.joins import join_lookup
from tillmark.sources.reader import Source
from tillmark.storage.tables import (
    TableLayout,
    PartitionValue,
    StoredTable,
    get_partition_values,
)
from tillmark.warehouse import Warehouse

_DIMENSIONS = ("organizations", "processors", "mcc_codes", "plans", "partnerships")


def refresh_interchange(
    spark: SparkSession,
    source: Source,
    target: str,
    loaded_before: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process card transactions loaded since the last refresh and return a monthly before/after comparison.

    All rows with the same `loaded_at` must be visible when the job reads them. If a load may still be
    in progress, pass its start time as `loaded_before`. Both tables record their own watermark, which a
    full build also sets on the mart, so the job is safe to rerun after an interruption at any point.
    """
    warehouse = Warehouse(spark, source, settings=settings)
    totals_table = StoredTable(
        spark,
        f"{target}/merchant_sale_totals",
        TableLayout("txn_month", spread_by="org_id"),
    )
    mart = mart_table(spark, target, CARD_INTERCHANGE)
    before_df = mart.read() if mart.exists() else None

    transactions_df = warehouse["stg_card_transactions"]
    if loaded_before:
        transactions_df = transactions_df.where(
            F.col("loaded_at") < timestamp_literal(loaded_before)
        )
    _append_new_totals(transactions_df, totals_table, _get_watermark(mart))
    replaced_months = _rebuild_affected_months(warehouse, totals_table, mart)

    after_df = mart.read()
    return _compare_monthly_totals(
        after_df.limit(0) if before_df is None else before_df, after_df, replaced_months
    )


def _append_new_totals(
    transactions_df: DataFrame,
    totals_table: StoredTable,
    mart_watermark: datetime | None,
) -> None:
    """Append new totals. Rows already covered by a full build get a separate `load` to avoid triggering a rebuild."""
    new_df = _filter_after_watermark(transactions_df, "loaded_at", totals_table)
    max_loaded_at = new_df.agg(F.max("loaded_at")).first()[0]
    if max_loaded_at is None and totals_table.exists():
        return
    max_loaded_at = max_loaded_at or datetime.min
    build_cutoff = timestamp_literal(mart_watermark or max_loaded_at)
    load_time = F.when(F.col("loaded_at") <= build_cutoff, build_cutoff).otherwise(
        timestamp_literal(max_loaded_at)
    )
    totals_table.append(
        merchant_sale_totals(new_df, load_time.alias("load")),
        **{LOADED_THROUGH: max_loaded_at.isoformat()},
    )


def _rebuild_affected_months(
    warehouse: Warehouse, totals_table: StoredTable, mart: StoredTable
) -> set[PartitionValue]:
    def roll_up(df: DataFrame) -> DataFrame:
        return roll_up_interchange(
            df, *[warehouse[name] for name in _DIMENSIONS], warehouse.settings
        )

    mart_watermark = _get_watermark(mart)
    totals_watermark = _get_watermark(totals_table)
    if mart_watermark and mart_watermark >= totals_watermark:
        return set()
    affected_months = get_partition_values(
        roll_up(_filter_after_watermark(totals_table.read(), "load", mart)), "txn_month"
    )
    rollup_df = roll_up(totals_table.read(affected_months))
    properties = {LOADED_THROUGH: totals_watermark.isoformat()}
    if mart_watermark:
        mart.replace_periods(rollup_df, affected_months, **properties)
    else:
        mart.replace(rollup_df, **properties)
    return affected_months


def _get_watermark(table: StoredTable) -> datetime | None:
    watermark = table.properties().get(LOADED_THROUGH)
    return datetime.fromisoformat(watermark) if watermark else None


def _filter_after_watermark(
    df: DataFrame, column: str, table: StoredTable
) -> DataFrame:
    """Return the rows after the watermark of `table`, or all rows if it has no watermark."""
    watermark = _get_watermark(table)
    return df.where(F.col(column) > timestamp_literal(watermark)) if watermark else df


def _compare_monthly_totals(
    before_df: DataFrame, after_df: DataFrame, replaced_months: set[PartitionValue]
) -> DataFrame:
    previous_counts_df = before_df.groupBy("txn_month").agg(
        F.sum("txn_count").alias("earlier_count")
    )
    monthly_totals_df = after_df.groupBy("txn_month").agg(
        F.count("*").alias("mart_rows"),
        F.sum("txn_count").alias("txn_count"),
        exact_sum("volume_usd").alias("volume_usd"),
    )
    return join_lookup(
        monthly_totals_df, previous_counts_df, ["txn_month"], "left"
    ).select(
        "txn_month",
        is_in_null_safe("txn_month", replaced_months).alias("replaced"),
        F.zeroifnull("earlier_count").alias("txn_count_before"),
        "mart_rows",
        "txn_count",
        "volume_usd",
    )
