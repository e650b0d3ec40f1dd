"""Staging models for payments, card transactions and chargebacks.

All three feeds retain `loaded_at` for jobs that handle record versions and late-arriving rows.
The published views omit it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import period_start, elapsed_whole_units
from tillmark.staging.base import ORG_ID_RENAME, stage

# November and December. Despite the name of the `is_q4` flag, October is not part of the season.
HOLIDAY_MONTHS = (11, 12)


def stage_payments(raw: DataFrame) -> DataFrame:
    """Add gross profit, status flags, completion time and calendar periods to each payment version."""
    payments = stage(
        raw,
        "payments",
        {"id": "payment_id", **ORG_ID_RENAME},
        keep_raw={"sanctions_screening_id": "raw_screening"},
    )
    profit = F.col("platform_fee_amount") - F.coalesce(
        "third_party_fee_amount", F.lit(0.0)
    )
    columns = payments.columns
    insert_index = columns.index("third_party_fee_amount") + 1
    payments = payments.select(
        *columns[:insert_index],
        profit.alias("gross_profit_usd"),
        *columns[insert_index:]
    )
    return payments.withColumns(
        {
            "is_completed": F.col("status") == "completed",
            "is_failed": F.col("status").isin("failed", "returned"),
            "is_outbound": F.col("direction") == "outbound",
            "is_inbound": F.col("direction") == "inbound",
            # Check the raw value: an unparseable screening id still indicates that the payment was screened.
            "was_sanctions_screened": F.col("raw_screening").isNotNull(),
            "hours_to_complete": elapsed_whole_units(
                "initiated_at", "completed_at", "hour"
            ),
            "initiated_date": period_start("initiated_at", "day"),
            "initiated_week": period_start("initiated_at", "week"),
            "initiated_month": period_start("initiated_at", "month"),
        }
    ).drop("raw_screening")


def stage_card_transactions(raw: DataFrame) -> DataFrame:
    """Add type, outcome and holiday-season flags and calendar periods to each card transaction."""
    return stage(
        raw, "card_transactions", {"id": "card_transaction_id", **ORG_ID_RENAME}
    ).withColumns(
        {
            "is_sale": F.col("transaction_type") == "sale",
            "is_approved": F.col("outcome") == "approved",
            "is_declined": F.col("outcome") == "declined",
            "is_refund": F.col("transaction_type") == "refund",
            "is_q4": F.month("created_at").isin(*HOLIDAY_MONTHS),
            "txn_date": period_start("created_at", "day"),
            "txn_month": period_start("created_at", "month"),
        }
    )


def stage_chargebacks(raw: DataFrame) -> DataFrame:
    """Add outcome flags and the month received. Amounts stay in the currency of the dispute."""
    return stage(
        raw, "chargebacks", {"id": "chargeback_id", **ORG_ID_RENAME}
    ).withColumns(
        {
            "merchant_won": F.col("status") == "won",
            "merchant_lost": F.col("status").isin("lost", "accepted"),
            "has_financial_loss": F.col("lost_amount") > 0,
            "received_month": period_start("received_at", "month"),
        }
    )
