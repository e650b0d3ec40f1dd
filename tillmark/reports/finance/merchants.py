"""Card volume and profit by merchant."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.amounts import (
    difference,
    exact_sum,
    safe_divide,
    sum_or_zero,
    to_micros,
)
from tillmark.operators.ordered import row_count, with_running_aggregates, total
from tillmark.sources.reader import Source
from tillmark.storage.workspace import materialize
from tillmark.warehouse import Warehouse


def top_merchants_by_industry_month(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the `top` merchants by approved volume for each industry and month, with their volume share."""
    warehouse = Warehouse(spark, source)
    orgs = warehouse["stg_organizations"].where(F.col("industry_id").isNotNull())
    merchants = materialize(
        facts.approved_sales(warehouse, "org_id", "txn_month", "amount_usd")
        .where(F.col("txn_month").isNotNull())
        .groupBy("org_id", "txn_month")
        .agg(
            F.count("*").alias("sale_count"),
            F.round(sum_or_zero("amount_usd"), 2).alias("volume_usd"),
        )
        .join(orgs.select("org_id", "industry_id", "display_name"), "org_id")
    )
    group_keys = ["industry_id", "txn_month"]
    totals = merchants.groupBy(*group_keys).agg(
        exact_sum("volume_usd").alias("market_usd")
    )
    # Filtering directly on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("volume_usd"), "org_id"
    )
    top_merchants = merchants.withColumn(
        "rank", F.row_number().over(rank_window)
    ).where(F.col("rank") <= top)
    return top_merchants.join(totals, group_keys).select(
        *group_keys,
        F.col("rank").cast("bigint").alias("merchant_rank"),
        "org_id",
        "display_name",
        "sale_count",
        "volume_usd",
        safe_divide("volume_usd", "market_usd").alias("volume_share"),
    )


def merchant_volume_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all merchants by approved volume and compute the cumulative volume share at each rank."""
    merchants = (
        facts.approved_sales(Warehouse(spark, source), "org_id", "amount_usd")
        .groupBy("org_id")
        .agg(F.round(sum_or_zero("amount_usd"), 2).alias("volume_usd"))
        .where("org_id IS NOT NULL AND volume_usd > 0")
    )
    volume_micros = to_micros("volume_usd")
    ranked = with_running_aggregates(
        merchants,
        keys=[],
        order_by=[F.desc("volume_usd"), "org_id"],
        before={"larger": row_count(), "larger_volume": total(volume_micros)},
        overall={"merchants": row_count(), "all_volume": total(volume_micros)},
    )
    return ranked.select(
        "org_id",
        "volume_usd",
        (F.col("larger") + 1).alias("merchant_rank"),
        ((F.col("larger_volume") + volume_micros) / F.col("all_volume")).alias(
            "cumulative_share"
        ),
        F.ceil((F.col("larger") + 1) * 100 / F.col("merchants")).alias("top_percent"),
    )


def org_unit_economics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's lifetime payment and card profit, with chargeback and support ticket counts."""
    warehouse = Warehouse(spark, source)
    payments = (
        facts.current_payments(
            warehouse, "org_id", "is_completed", facts.gross_profit().alias("profit")
        )
        .where("is_completed")
        .groupBy("org_id")
        .agg(
            F.count("*").alias("completed_payments"),
            exact_sum("profit").alias("payment_profit_usd"),
        )
    )
    card_profit = difference(
        sum_or_zero("platform_fee_amount"), sum_or_zero("interchange_amount")
    )
    cards = (
        facts.approved_sales(
            warehouse, "org_id", "platform_fee_amount", "interchange_amount"
        )
        .groupBy("org_id")
        .agg(F.count("*").alias("card_sales"), card_profit.alias("card_profit_usd"))
    )
    disputes = (
        facts.chargebacks(warehouse, "org_id")
        .groupBy("org_id")
        .agg(F.count("*").alias("chargeback_count"))
    )
    tickets = (
        warehouse["stg_support_tickets"]
        .groupBy("org_id")
        .agg(F.count("*").alias("ticket_count"))
    )
    return (
        facts.get_customers(warehouse, "account_status")
        .join(payments, "org_id", "left")
        .join(cards, "org_id", "left")
        .fillna(0)
        .withColumn(
            "total_profit_usd",
            difference("payment_profit_usd", -F.col("card_profit_usd")),
        )
        .join(disputes, "org_id", "left")
        .join(tickets, "org_id", "left")
        .fillna(0)
        .withColumn(
            "profit_per_ticket_usd", safe_divide("total_profit_usd", "ticket_count")
        )
    )
