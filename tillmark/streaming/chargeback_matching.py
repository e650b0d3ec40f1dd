"""Match chargebacks to the card transactions they dispute, regardless of arrival order.

A stream-stream join would hold every card transaction in executor state, with all disputes for one
transaction in a single task. Instead, both sides go to append-only tables partitioned by month and sorted by
transaction ID. Each batch reads only the pages its rows can match, using a join that can split a skewed key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import (
    elapsed,
    month_starts,
    period_start,
    elapsed_whole_units,
)
from tillmark.operators.frames import union_all
from tillmark.operators.picks import deduplicate
from tillmark.staging.transactions import stage_card_transactions, stage_chargebacks
from tillmark.storage.merge import KeyedTable
from tillmark.storage.tables import PartitionValue, get_partition_values
from tillmark.storage.workspace import checkpoint, resolve_target
from tillmark.streaming.ledger import Ledger
from tillmark.streaming.runner import DEFAULT_TRIGGER, Pace, run_stream

_DISPUTE_COLUMNS = (
    "chargeback_id",
    "card_transaction_id",
    "org_id",
    "reason_category",
    "dispute_amount",
    "received_at",
)
_CARD_DETAIL_COLUMNS = ("processor_id", "amount_usd", "risk_score", "sold_at")
_CARD_ID = "card_transaction_id"
_CARD_COLUMNS = (_CARD_ID, *_CARD_DETAIL_COLUMNS)


def stream_chargeback_matching(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
    within_days: int = 120,
) -> DataFrame:
    """Join chargebacks to their card transactions, keeping those received within `within_days` of the transaction."""
    staged_transactions_df = stage_card_transactions(
        pace.read(spark, source, "card_transactions")
    )
    transaction_stream = staged_transactions_df.withColumnRenamed(
        "created_at", "sold_at"
    ).select(*_CARD_COLUMNS)
    dispute_stream = stage_chargebacks(pace.read(spark, source, "chargebacks")).select(
        *_DISPUTE_COLUMNS
    )

    target = resolve_target(spark, target)
    transactions_table = Ledger(
        _extract_card_transactions(transaction_stream),
        f"{target}/card_ledger",
        _CARD_ID,
    )
    disputes_table = Ledger(
        _extract_disputes(dispute_stream),
        f"{target}/dispute_ledger",
        _CARD_ID,
        "chargeback_id",
    )
    path = f"{target}/chargeback_matches"
    matches_table = KeyedTable(
        _match_disputes(dispute_stream, transaction_stream, within_days),
        path,
        "chargeback_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        # Join new transactions to disputes from earlier batches, and new disputes to all transactions so far.
        new_transactions_df = transactions_table.add(
            _extract_card_transactions(batch_df), batch_id
        )
        prior_disputes_df = disputes_table.read(
            _months_within(new_transactions_df, within_days),
            card_transaction_id=new_transactions_df,
        )
        new_disputes_df = disputes_table.add(_extract_disputes(batch_df), batch_id)
        transactions_df = transactions_table.read(
            _months_within(new_disputes_df, -within_days),
            card_transaction_id=new_disputes_df,
        )
        matches_df = _match_disputes(
            prior_disputes_df, new_transactions_df, within_days
        ).union(_match_disputes(new_disputes_df, transactions_df, within_days))
        matches_table.merge(checkpoint(deduplicate(matches_df, "chargeback_id")))

    run_stream(
        union_all([transaction_stream, dispute_stream]),
        matches_table.table,
        process_batch,
        pace,
    )
    return matches_table.read()


def _extract_card_transactions(batch_df: DataFrame) -> DataFrame:
    transactions_df = deduplicate(
        batch_df.where("sold_at IS NOT NULL").select(*_CARD_COLUMNS),
        "card_transaction_id",
    )
    return transactions_df.withColumn("month", period_start("sold_at", "month"))


def _extract_disputes(batch_df: DataFrame) -> DataFrame:
    disputes_df = deduplicate(
        batch_df.where("received_at IS NOT NULL").select(*_DISPUTE_COLUMNS),
        "chargeback_id",
    )
    return disputes_df.withColumn("month", period_start("received_at", "month"))


def _months_within(df: DataFrame, days: int) -> set[PartitionValue]:
    """Return the months in `df` and those up to `days` days after them, or before them if `days` is negative."""
    start_date = F.date_add("month", min(days, 0))
    end_date = F.date_add(F.last_day("month"), max(days, 0))
    months_df = (
        df.select("month")
        .distinct()
        .select(F.explode(month_starts(start_date, end_date)).alias("month"))
    )
    return get_partition_values(months_df, "month")


def _match_disputes(
    disputes_df: DataFrame, transactions_df: DataFrame, within_days: int
) -> DataFrame:
    return (
        disputes_df.select(*_DISPUTE_COLUMNS)
        .join(transactions_df.select(*_CARD_COLUMNS), "card_transaction_id")
        .where(elapsed("sold_at", "received_at", "day").between(0, within_days))
        .select(
            *_DISPUTE_COLUMNS,
            *_CARD_DETAIL_COLUMNS,
            elapsed_whole_units("sold_at", "received_at", "day").alias(
                "days_to_dispute"
            ),
        )
    )
