"""Campaign cohort mart: acquisition cost, recurring revenue and early churn by campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import exact_mean, safe_divide
from tillmark.functions.dates import elapsed_whole_units
from tillmark.operators.picks import latest_per_key

# Statuses that an org can only have after becoming a customer.
ACTIVATED_STATUSES = ("active", "past_due", "churned", "suspended")

_COUNT_COLUMNS = [
    "attributed_orgs",
    "activated_orgs",
    "churned_orgs",
    "churned_within_90d",
]


def last_touch_campaigns(attributions: DataFrame) -> DataFrame:
    """Return the latest last-touch `campaign_id` for each `org_id`, breaking ties by highest campaign id."""
    touchpoints = attributions.where(
        "attribution_model = 'last_touch' AND organization_id IS NOT NULL"
    ).selectExpr(
        "organization_id AS org_id",
        "touchpoint_at",
        "marketing_campaign_id AS campaign_id",
    )
    return latest_per_key(
        touchpoints, ["org_id"], ["touchpoint_at", "campaign_id"]
    ).drop("touchpoint_at")


def campaign_cohort_churn(
    campaigns: DataFrame,
    attributions: DataFrame,
    summary: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row of cohort metrics per campaign, assigning orgs by their latest last-touch attribution.

    Internal and unknown orgs count as attributed, but never as activated or churned.
    """
    is_churned = F.col("account_status") == "churned"
    is_early_churn = (
        elapsed_whole_units("org_created_at", "churned_at", "day")
        <= settings.early_churn_days
    )
    cohorts = (
        last_touch_campaigns(attributions)
        .join(summary, "org_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("attributed_orgs"),
            F.count_if(F.col("account_status").isin(*ACTIVATED_STATUSES)).alias(
                "activated_orgs"
            ),
            F.count_if(is_churned).alias("churned_orgs"),
            F.count_if(is_churned & is_early_churn).alias("churned_within_90d"),
            exact_mean("mrr_usd").alias("mean_mrr"),
        )
    )
    return (
        campaigns.join(cohorts, "campaign_id", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "campaign_id",
            "campaign_name",
            "campaign_type",
            "channel",
            F.col("started_at").alias("campaign_start_date"),
            F.col("ended_at").alias("campaign_end_date"),
            "spend_usd",
            "is_bad_fit_campaign",
            *_COUNT_COLUMNS,
            F.round(F.try_divide("churned_within_90d", "attributed_orgs"), 4).alias(
                "churn_rate_90d"
            ),
            F.round("mean_mrr", 2).alias("avg_org_mrr_usd"),
            F.round(safe_divide("spend_usd", "activated_orgs"), 2).alias("cac_usd"),
        )
    )
