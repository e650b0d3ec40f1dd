"""Chargeback amounts in USD and merchant payouts net of lost disputes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.billing.rates import DailyRates
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import (
    difference,
    exact_sum_over,
    sum_or_zero,
    without_dust,
)
from tillmark.functions.dates import timestamp_literal, period_start
from tillmark.operators.frames import union_all
from tillmark.sources.reader import Source
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.workspace import resolve_target
from tillmark.warehouse import Warehouse


def chargebacks_in_usd(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each dispute's amounts to USD and compute the FX effect on its loss.

    The disputed amount uses the exchange rate on the received date. Won and lost amounts use the rate on
    the resolved date. An amount is null if its rate is missing.
    """
    return _convert_disputes_to_usd(Warehouse(spark, source)).drop("resolved_at")


def merchant_payout_ledger(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite `payout_ledger` with each merchant's daily payout: card settlements minus lost disputes.

    A day with a negative closing balance has no payout, and the shortfall carries forward until later
    sales cover it. Payouts are never clawed back, so the cumulative payout equals the running maximum of
    the merchant's cumulative earnings. This avoids iteration, and the window processes one row per day.
    """
    warehouse = Warehouse(spark, source)
    settlements = facts.card_transactions(
        warehouse,
        "org_id",
        F.col("settled_at").alias("booked_at"),
        F.col("net_settlement_amount").alias("settled"),
        where="is_approved AND net_settlement_amount IS NOT NULL",
    )
    lost_disputes = _convert_disputes_to_usd(warehouse).where("lost_usd > 0")
    org_window = Window.partitionBy("org_id").orderBy("ledger_date")
    ledger = (
        union_all(
            [
                settlements,
                lost_disputes.selectExpr(
                    "org_id", "resolved_at AS booked_at", "lost_usd"
                ),
            ]
        )
        .where(
            F.col("org_id").isNotNull()
            & (F.col("booked_at") < timestamp_literal(as_of))
        )
        .groupBy("org_id", period_start("booked_at", "day").alias("ledger_date"))
        .agg(
            F.count("*").alias("entry_count"),
            sum_or_zero("settled").alias("settled_usd"),
            sum_or_zero("lost_usd").alias("chargeback_usd"),
        )
        .withColumn(
            "earned",
            exact_sum_over(difference("settled_usd", "chargeback_usd"), org_window),
        )
        .withColumn("paid", F.greatest(F.max("earned").over(org_window), F.lit(0.0)))
        .withColumn(
            "payout_usd", difference("paid", F.lag("paid", 1, 0.0).over(org_window))
        )
        .withColumn("shortfall_usd", difference("paid", "earned"))
    )
    amount_columns = [
        without_dust(name).alias(name)
        for name in ledger.columns
        if name.endswith("_usd")
    ]
    path = f"{resolve_target(spark, target)}/payout_ledger"
    table = StoredTable(spark, path, TableLayout(cluster_by=("ledger_date", "org_id")))
    table.replace(
        ledger.select("org_id", "ledger_date", "entry_count", *amount_columns)
    )
    return table.read()


def _convert_disputes_to_usd(warehouse: Warehouse) -> DataFrame:
    rates = DailyRates(warehouse.sources.read_table("fx_rates"))
    amount_columns = ("dispute_amount", "won_amount", "lost_amount")
    disputes = facts.chargebacks(
        warehouse,
        "org_id",
        "currency_code",
        "received_at",
        "resolved_at",
        *amount_columns,
    )
    for event in ("received", "resolved"):
        disputes = rates.added_to(
            disputes, period_start(f"{event}_at", "day"), f"{event}_rate"
        )
    return disputes.selectExpr(
        "chargeback_id",
        "org_id",
        "currency_code",
        "received_rate",
        "resolved_rate",
        "dispute_amount * received_rate AS disputed_usd",
        "won_amount * resolved_rate AS won_usd",
        "lost_amount * resolved_rate AS lost_usd",
        "lost_amount * (resolved_rate - received_rate) AS fx_effect_usd",
        "resolved_at",
    )
