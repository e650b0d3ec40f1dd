"""Chargeback reports: vintage curves, merchant watchlist, risk thresholds and dispute outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import (
    MILLION,
    difference,
    exact_sum,
    exact_sum_over,
    sum_or_zero,
    to_micros,
)
from tillmark.functions.conditions import is_true
from tillmark.functions.dates import (
    elapsed,
    timestamp_literal,
    month_number,
    period_start,
)
from tillmark.marts.dimensions import industry_attributes, org_dimension_keys
from tillmark.operators.frames import union_all
from tillmark.operators.medians import counts_and_median
from tillmark.operators.series import trailing_days_window
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse


def chargeback_vintage_curves(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 6,
) -> DataFrame:
    """Return the share of each month's approved sales disputed within 0, 1, ... `months` calendar months.

    The chargeback mart counts a dispute when it is received. This report assigns it to the sale month,
    so vintages can be compared at the same age. Each sale counts as disputed at most once.
    """
    warehouse = Warehouse(spark, source)
    # Only the dispute month matters, so deduplicate to one timestamp per sale and month.
    disputes = (
        warehouse["stg_chargebacks"]
        .groupBy("card_transaction_id", "received_month")
        .agg(F.max("received_at").alias("received_at"))
        .groupBy("card_transaction_id")
        .agg(F.collect_list("received_at").alias("received"))
    )
    disputed_at = F.array_min(
        F.filter("received", lambda received_at: received_at >= F.col("created_at"))
    )
    monthly_sales = (
        facts.approved_sales(warehouse, "created_at", "amount_usd")
        .join(disputes, "card_transaction_id", "left")
        .groupBy(
            period_start("created_at", "month").alias("sale_month"),
            period_start(disputed_at, "month").alias("dispute_month"),
        )
        .agg(F.count("*").alias("sales"), exact_sum("amount_usd").alias("volume"))
    )

    age_months = month_number(timestamp_literal(as_of)) - month_number("sale_month")
    is_disputed = month_number("dispute_month") - month_number("sale_month") <= F.col(
        "months_after"
    )
    return (
        monthly_sales.where(age_months >= 0)
        .withColumn(
            "months_after",
            F.explode(F.sequence(F.lit(0), F.least(age_months, F.lit(months)))),
        )
        .groupBy("sale_month", "months_after")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum(F.when(is_disputed, F.col("sales")).otherwise(0)).alias(
                "disputed_count"
            ),
            sum_or_zero(F.when(is_disputed, F.col("volume"))).alias("disputed_usd"),
        )
        .withColumn("cumulative_rate", F.col("disputed_count") / F.col("sale_count"))
    )


def merchant_chargeback_watchlist(
    spark: SparkSession,
    source: Source,
    min_chargebacks: int = 3,
    baseline_multiple: float = 2.0,
) -> DataFrame:
    """Return each merchant's trailing 90-day chargeback rate for every day it received a chargeback.

    A row is flagged if it has at least `min_chargebacks` and its rate exceeds `baseline_multiple` times
    the industry baseline.
    """
    warehouse = Warehouse(spark, source)
    events = union_all(
        [
            facts.chargebacks(
                warehouse,
                "org_id",
                period_start("received_at", "day").alias("received_date"),
            ),
            facts.approved_sales(
                warehouse, "org_id", F.col("txn_date").alias("received_date")
            ),
        ]
    )
    window = trailing_days_window(["org_id"], "received_date", 90)
    trailing_counts = (
        events.where("org_id IS NOT NULL AND received_date IS NOT NULL")
        .groupBy("org_id", "received_date")
        .agg(
            F.count("chargeback_id").alias("disputes"),
            F.count("card_transaction_id").alias("sales"),
        )
        .withColumns(
            {
                "chargebacks_90d": F.sum("disputes").over(window),
                "sales_90d": F.sum("sales").over(window),
            }
        )
        .where("disputes > 0")
    )
    dispute_count = F.col("chargebacks_90d")
    sale_count = F.col("sales_90d")
    exceeds_threshold = (
        to_micros(dispute_count)
        > to_micros("typical_chargeback_rate") * sale_count * baseline_multiple
    )
    return (
        trailing_counts.join(
            org_dimension_keys(warehouse["organizations"]), "org_id", "left"
        )
        .join(industry_attributes(warehouse["industries"]), "industry_id", "left")
        .select(
            "org_id",
            "received_date",
            dispute_count,
            sale_count,
            F.try_divide(dispute_count, sale_count).alias("rate_90d"),
            F.col("typical_chargeback_rate").alias("baseline_rate"),
            is_true(
                (dispute_count >= min_chargebacks)
                & (sale_count > 0)
                & exceeds_threshold
            ).alias("is_flagged"),
        )
    )


def risk_threshold_tradeoff(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    maturity_days: int = 120,
    steps: int = 20,
) -> DataFrame:
    """Estimate the savings and cost of declining all sales at or above each risk score threshold.

    Savings are the amounts of sales that were later disputed; cost is the lost margin on the rest.
    Thresholds are multiples of 1/`steps`, with one row per non-empty score bin. Only sales at least
    `maturity_days` old at `as_of` are included, because newer ones can still be disputed.
    """
    warehouse = Warehouse(spark, source)
    margin = difference(
        F.zeroifnull("platform_fee_amount"), F.zeroifnull("interchange_amount")
    )
    score_bin = F.floor(
        to_micros(F.least(F.greatest("risk_score", F.lit(0.0)), F.lit(1.0)))
        * steps
        / MILLION
    )
    is_disputed = F.col("disputed")
    approved_sales = facts.approved_sales(
        warehouse, "created_at", "risk_score", "amount_usd", margin.alias("margin")
    )
    mature_sales = approved_sales.where(
        elapsed("created_at", timestamp_literal(as_of), "day") >= maturity_days
    )
    bins = (
        facts.with_dispute_flag(warehouse, mature_sales.where("risk_score IS NOT NULL"))
        .groupBy((score_bin / steps).alias("threshold"))
        .agg(
            F.count("*").alias("sales"),
            F.count_if(is_disputed).alias("disputes"),
            sum_or_zero(F.when(is_disputed, F.col("amount_usd"))).alias("saved"),
            sum_or_zero(F.when(~is_disputed, F.col("margin"))).alias("lost"),
        )
    )
    # Unpartitioned windows are safe here because the input has at most `steps` + 1 rows.
    decline_window = Window.orderBy(F.desc("threshold"))
    total_window = decline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sale_count = F.sum("sales")
    dispute_count = F.sum("disputes")
    return bins.select(
        "threshold",
        sale_count.over(decline_window).alias("declined_sales"),
        (sale_count.over(decline_window) / sale_count.over(total_window)).alias(
            "declined_share"
        ),
        dispute_count.over(decline_window).alias("avoided_disputes"),
        F.try_divide(
            dispute_count.over(decline_window), dispute_count.over(total_window)
        ).alias("avoided_share"),
        exact_sum_over("saved", decline_window).alias("avoided_usd"),
        exact_sum_over("lost", decline_window).alias("lost_margin_usd"),
    ).withColumn("net_benefit_usd", difference("avoided_usd", "lost_margin_usd"))


def chargeback_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return win rates and median days to resolution by reason, network and response timeliness."""
    response = (
        F.when(F.col("responded_at").isNull(), "none")
        .when(F.col("responded_at") > F.col("respond_by"), "late")
        .otherwise("on_time")
    )
    flags = {
        "won_count": "merchant_won",
        "lost_count": "merchant_lost",
        "financial_loss_count": "has_financial_loss",
    }
    disputes = facts.chargebacks(
        Warehouse(spark, source),
        "reason_category",
        "network",
        *flags.values(),
        response.alias("response"),
        elapsed("received_at", "resolved_at", "day").alias("days"),
    )
    group_keys = ["reason_category", "network", "response"]
    count_conditions = {"chargeback_count": F.lit(True)} | {
        name: F.col(flag) for name, flag in flags.items()
    }
    return counts_and_median(
        disputes, group_keys, count_conditions, F.col("days"), "median_days_to_resolve"
    ).select(
        *group_keys,
        *count_conditions,
        F.try_divide("won_count", F.col("won_count") + F.col("lost_count")).alias(
            "win_rate"
        ),
        "median_days_to_resolve",
    )
