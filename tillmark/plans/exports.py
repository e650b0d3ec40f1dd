"""Export typed, deduplicated fact tables for repeated analytical queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.picks import latest_per_key
from tillmark.sources.reader import Source
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.workspace import resolve_target
from tillmark.warehouse import Warehouse


def export_chargebacks(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite `fact_chargebacks`. It is small and usually read in full, so it is not partitioned or clustered."""
    chargebacks_df = (
        Warehouse(spark, source)["stg_chargebacks"].drop("loaded_at").distinct()
    )
    return _export(chargebacks_df, target, "fact_chargebacks", TableLayout())


def export_card_transactions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite `fact_card_transactions`, partitioned by month.

    The raw feed stores timestamps as strings, so querying it for a single month requires a full scan.
    """
    transactions_df = (
        Warehouse(spark, source)["stg_card_transactions"].drop("loaded_at").distinct()
    )
    layout = TableLayout("txn_month", ("org_id",), "card_transaction_id")
    return _export(transactions_df, target, "fact_card_transactions", layout)


def export_health_snapshots(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite `fact_health_snapshots`, clustered to colocate each org's history."""
    scores_df = Warehouse(spark, source)["stg_customer_health_scores"].dropna(
        subset=["org_id", "score_date"]
    )
    snapshots_df = latest_per_key(
        scores_df, ["org_id", "score_date"], ["health_score_id"]
    )
    return _export(
        snapshots_df,
        target,
        "fact_health_snapshots",
        TableLayout(cluster_by=("org_id", "score_date")),
    )


def _export(
    df: DataFrame, target: str | None, name: str, layout: TableLayout
) -> DataFrame:
    table = StoredTable(
        df.sparkSession, f"{resolve_target(df.sparkSession, target)}/{name}", layout
    )
    table.replace(df)
    return table.read()
