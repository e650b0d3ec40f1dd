"""Chargeback rate mart: disputes per approved sale, by industry and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import MILLION, exact_sum, sum_or_zero, to_micros
from tillmark.functions.keys import surrogate_key
from tillmark.marts.dimensions import industry_attributes, org_dimension_keys
from tillmark.operators.frames import union_all


def chargeback_rate(
    cards: DataFrame,
    chargebacks: DataFrame,
    organizations: DataFrame,
    industries: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per industry and month with at least one approved sale.

    Chargebacks are counted in the month they were received, not the month of the sale, so the rate
    can exceed 1. Disputed amounts are summed without currency conversion.
    """
    sales = (
        cards.where("is_sale AND is_approved")
        .groupBy("org_id", "txn_month")
        .agg(F.count("*").alias("sales"), exact_sum("amount_usd").alias("volume"))
    )
    disputes = (
        chargebacks.where(F.col("received_month").isNotNull())
        .groupBy("org_id", F.col("received_month").alias("txn_month"))
        .agg(
            F.count("*").alias("disputes"),
            exact_sum("dispute_amount").alias("disputed"),
            exact_sum("lost_amount").alias("lost"),
        )
    )
    # Union sales and disputes first so that organizations are joined only once.
    monthly_totals = (
        union_all([sales, disputes])
        .join(org_dimension_keys(organizations), "org_id")
        .groupBy("industry_id", "txn_month")
        .agg(
            F.sum("sales").alias("approved_sale_count"),
            exact_sum("volume").alias("sale_volume_usd"),
            F.zeroifnull(F.sum("disputes")).alias("chargeback_count"),
            sum_or_zero("disputed").alias("disputed_amount_usd"),
            sum_or_zero("lost").alias("lost_amount_usd"),
        )
        .where("approved_sale_count > 0")
    )

    sale_count = F.col("approved_sale_count")
    dispute_count = F.col("chargeback_count")
    # Compute rate minus baseline over a common denominator so that exact halfway values round correctly.
    excess_micros = (
        dispute_count * MILLION - to_micros("typical_chargeback_rate") * sale_count
    )
    return monthly_totals.join(industry_attributes(industries), "industry_id").select(
        surrogate_key("industry_name", "txn_month").alias("industry_month_key"),
        "txn_month",
        "industry_name",
        "sector",
        F.col("typical_chargeback_rate").alias("industry_baseline_cb_rate"),
        "approved_sale_count",
        "sale_volume_usd",
        "chargeback_count",
        "disputed_amount_usd",
        "lost_amount_usd",
        F.round(dispute_count / sale_count, 6).alias("chargeback_rate"),
        F.round(excess_micros / (sale_count * MILLION), 6).alias("cb_rate_vs_baseline"),
        (F.col("industry_name") == settings.focus_industry).alias(
            "is_subscription_box"
        ),
    )
