"""Card interchange mart: the platform's interchange cost by processor, merchant category, plan and partner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import exact_sum, safe_divide
from tillmark.functions.keys import surrogate_key
from tillmark.marts.dimensions import (
    merchant_category_attributes,
    org_dimension_keys,
    partner_attributes,
    plan_attributes,
    processor_attributes,
)

INTERCHANGE_GRAIN = (
    "txn_month",
    "processor_name",
    "processor_type",
    "mcc_category",
    "mcc_risk_band",
    "plan_tier",
    "partner_short_code",
)
# The surrogate key omits two grain columns, so it is not guaranteed to be unique.
_KEY_COLUMNS = (
    "txn_month",
    "processor_name",
    "mcc_category",
    "plan_tier",
    "partner_short_code",
)


def card_interchange(
    cards: DataFrame,
    organizations: DataFrame,
    processors: DataFrame,
    mcc_codes: DataFrame,
    plans: DataFrame,
    partnerships: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate monthly volume, interchange cost and declines for sales with a known org and processor.

    Volume includes declined sales, and every sale is attributed to its org's current plan.
    """
    totals = merchant_sale_totals(cards)
    return roll_up_interchange(
        totals, organizations, processors, mcc_codes, plans, partnerships, settings
    )


def merchant_sale_totals(cards: DataFrame, *extra_group_columns: Column) -> DataFrame:
    """Pre-aggregate sales by merchant, month, processor and category. Totals are additive across loads."""
    return (
        cards.where("is_sale")
        .groupBy("txn_month", "org_id", "processor_id", "mcc_id", *extra_group_columns)
        .agg(
            F.count("*").alias("sales"),
            F.count_if("is_declined").alias("declines"),
            exact_sum("amount_usd").alias("volume"),
            exact_sum("interchange_amount").alias("interchange"),
            F.sum(F.col("interchange_rate_bps").cast("double")).alias("bps_sum"),
            F.count("interchange_rate_bps").alias("bps_count"),
            exact_sum("risk_score").alias("risk_sum"),
            F.count("risk_score").alias("risk_count"),
        )
    )


def roll_up_interchange(
    totals: DataFrame,
    organizations: DataFrame,
    processors: DataFrame,
    mcc_codes: DataFrame,
    plans: DataFrame,
    partnerships: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join the output of `merchant_sale_totals` to its dimensions and roll it up to the mart grain."""
    aggregated = (
        totals.join(org_dimension_keys(organizations), "org_id")
        .join(processor_attributes(processors), "processor_id")
        .join(merchant_category_attributes(mcc_codes), "mcc_id", "left")
        .join(plan_attributes(plans, "current_plan_id"), "current_plan_id", "left")
        .join(partner_attributes(partnerships), "partner_id", "left")
        .groupBy(*INTERCHANGE_GRAIN)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("sales", "declines", "bps_sum", "bps_count", "risk_count")
            ],
            *[
                exact_sum(name).alias(name)
                for name in ("volume", "interchange", "risk_sum")
            ],
        )
    )
    # Each group has a single processor, so the focus processor's volume share is either 0 or 1.
    is_focus_processor = F.col("processor_name").eqNullSafe(settings.focus_processor)
    return aggregated.select(
        surrogate_key(*_KEY_COLUMNS).alias("processor_month_key"),
        *INTERCHANGE_GRAIN,
        F.col("sales").alias("txn_count"),
        F.col("volume").alias("volume_usd"),
        F.col("interchange").alias("total_interchange_usd"),
        F.round(F.try_divide("bps_sum", "bps_count"), 2).alias("avg_interchange_bps"),
        F.round(safe_divide("interchange", "volume"), 6).alias(
            "effective_interchange_rate"
        ),
        F.when(F.col("volume") != 0, is_focus_processor.cast("double")).alias(
            "helios_volume_share"
        ),
        F.round(safe_divide("risk_sum", "risk_count"), 4).alias("avg_risk_score"),
        F.round(F.try_divide("declines", "sales"), 4).alias("decline_rate"),
    )
