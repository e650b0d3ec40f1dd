"""Org summary mart: the customer dimension used by most downstream analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import period_start
from tillmark.marts.dimensions import (
    industry_attributes,
    partner_attributes,
    plan_attributes,
)
from tillmark.operators.picks import latest_per_key

# Statuses in which a subscription or an account is still being billed.
BILLED_STATUSES = ("active", "past_due")

_PROFILE_COLUMNS = (
    "org_id",
    "legal_name",
    "display_name",
    "account_status",
    "signup_source",
    "city",
    "state_or_region",
    "default_currency_code",
    "nps_score_latest",
    "churn_reason",
    "is_churned",
    "is_active",
    "is_kyc_stalled",
    "days_as_customer",
    "is_bad_fit_campaign_org",
)
_MILESTONE_COLUMNS = ("org_created_at", "activated_at", "trial_ended_at", "churned_at")
_HEALTH_COLUMNS = (
    "health_score",
    "health_band",
    "churn_risk_score",
    "primary_risk_signal",
    "login_count_30d",
    "payments_count_30d",
    "payment_volume_30d_usd",
    "is_sleeping",
    "is_high_churn_risk",
    "shows_login_decline",
)


def org_summary(
    orgs: DataFrame,
    subscriptions: DataFrame,
    health_scores: DataFrame,
    plans: DataFrame,
    partnerships: DataFrame,
    industries: DataFrame,
) -> DataFrame:
    """Return one row per customer org with its plan, partner, industry, current subscription and latest health score.

    Timestamp ties between subscriptions or snapshots are broken by highest id, so results are deterministic.
    """
    billed_subscriptions = subscriptions.where(
        F.col("status").isin(*BILLED_STATUSES)
    ).select(
        "org_id",
        "started_at",
        "subscription_id",
        "mrr_usd",
        "arr_usd",
        "is_migrated",
        "is_grandfathered",
    )
    health_snapshots = health_scores.select(
        "org_id", "score_date", "health_score_id", *_HEALTH_COLUMNS
    )
    return (
        orgs.where("is_customer_org")
        .select(
            *_PROFILE_COLUMNS,
            *_MILESTONE_COLUMNS,
            "current_plan_id",
            "partner_id",
            "industry_id",
        )
        .join(
            latest_per_key(
                billed_subscriptions, ["org_id"], ["started_at", "subscription_id"]
            ),
            "org_id",
            "left",
        )
        .join(
            latest_per_key(
                health_snapshots, ["org_id"], ["score_date", "health_score_id"]
            ),
            "org_id",
            "left",
        )
        .join(plan_attributes(plans, "current_plan_id"), "current_plan_id", "left")
        .join(partner_attributes(partnerships), "partner_id", "left")
        .join(industry_attributes(industries), "industry_id", "left")
        .fillna(0.0, ["mrr_usd", "arr_usd"])
        .select(
            *_PROFILE_COLUMNS,
            "plan_tier",
            "plan_base_price_usd",
            "included_payments_count",
            "mrr_usd",
            "arr_usd",
            F.col("is_migrated").alias("is_migrated_plan"),
            "is_grandfathered",
            "partner_name",
            "partner_short_code",
            "partnership_type",
            "industry_name",
            F.col("sector").alias("industry_sector"),
            F.col("typical_chargeback_rate").alias("industry_typical_cb_rate"),
            *_MILESTONE_COLUMNS,
            period_start("org_created_at", "month").alias("org_created_month"),
            F.col("score_date").alias("health_score_date"),
            *_HEALTH_COLUMNS,
        )
    )
