"""Streaming hourly card volume per processor.

Duplicate sales can arrive arbitrarily late, so deduplication must retain every ID, which is too much for
the state store. A duplicate has the same event time as its original, so the IDs are stored in a ledger
partitioned by sale month, and each batch scans only the ID ranges that it overlaps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.amounts import sum_or_zero
from tillmark.functions.dates import hour_start
from tillmark.operators.picks import deduplicate
from tillmark.staging.transactions import stage_card_transactions
from tillmark.storage.merge import upsert
from tillmark.storage.tables import TableLayout, StoredTable, get_partition_values
from tillmark.storage.workspace import checkpoint, resolve_target
from tillmark.streaming.ledger import Ledger, is_batch_pending
from tillmark.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

_ID = "card_transaction_id"
_HOURLY_KEYS = ("month", "hour_start", "processor_id")


def stream_processor_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain hourly sales, approved volume and decline rate per processor, handling duplicates and late data."""
    sales_df = (
        stage_card_transactions(pace.read(spark, source, "card_transactions"))
        .where("is_sale")
        .select(
            _ID,
            F.col("txn_month").alias("month"),
            hour_start("created_at").alias("hour_start"),
            "processor_id",
            F.lit(1).alias("sale_count"),
            F.col("is_approved").cast("int").alias("approved_count"),
            F.col("is_declined").cast("int").alias("declined_count"),
            F.when(F.col("is_approved"), F.col("amount_usd")).alias("approved_usd"),
        )
    )
    target = resolve_target(spark, target)
    ledger = Ledger(sales_df.select(_ID, "month"), f"{target}/sale_id_ledger", _ID)
    hourly_table = StoredTable(
        spark, f"{target}/processor_hourly", TableLayout("month", ("hour_start",))
    )
    hourly_table.create_if_missing(_aggregate_hourly(sales_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(deduplicate(batch_df, _ID).where("month IS NOT NULL"))
        if not ledger.table.is_empty():
            # Filter the ledger to the batch's IDs first, to avoid shuffling it for a small batch.
            seen_df = ledger.read(
                get_partition_values(new_df, "month"), card_transaction_id=new_df
            ).join(new_df, _ID, "left_semi")
            new_df = checkpoint(new_df.join(seen_df, _ID, "left_anti"))
        # Upsert the totals first: once the IDs are in the ledger, a replay drops these sales as duplicates.
        if is_batch_pending(hourly_table, batch_id):
            upsert(
                hourly_table,
                _aggregate_hourly(new_df),
                _HOURLY_KEYS,
                combine=_aggregate_hourly,
                batch=batch_id,
            )
        ledger.add(new_df.select(_ID, "month"), batch_id)

    run_stream(sales_df, hourly_table, process_batch, pace)
    return hourly_table.read().drop("month")


def _aggregate_hourly(parts: DataFrame) -> DataFrame:
    """Aggregate individual sales or partial aggregates into hourly totals."""
    count_columns = ("sale_count", "approved_count", "declined_count")
    return (
        parts.groupBy(*_HOURLY_KEYS)
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            sum_or_zero("approved_usd").alias("approved_usd"),
        )
        .withColumn("decline_rate", F.col("declined_count") / F.col("sale_count"))
    )
