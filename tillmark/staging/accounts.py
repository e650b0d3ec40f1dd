"""Staging models for organizations, subscriptions, health scores and marketing campaigns."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.functions.dates import (
    timestamp_literal,
    period_start,
    utc_now,
    elapsed_whole_units,
)
from tillmark.sources.conform import parse_column
from tillmark.staging.base import ORG_ID_RENAME, stage

# Display name prefix of the platform's internal accounts.
INTERNAL_PREFIX = "[Internal]"
# A LIKE pattern for unlimited-usage terms. The pricing text is often not valid JSON, so it is not parsed.
UNLIMITED_USAGE_PATTERN = '%"unlimited_usage": true%'


def stage_organizations(
    raw: DataFrame,
    as_of: datetime | None = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add customer, status and bad-fit campaign flags, and tenure up to churn (falling back to `as_of`, then now)."""
    status = F.col("account_status")
    tenure_end = F.coalesce(
        "churned_at", timestamp_literal(as_of) if as_of else utc_now()
    )
    return stage(
        raw, "organizations", {"id": "org_id", "created_at": "org_created_at"}
    ).withColumns(
        {
            "is_customer_org": ~F.col("display_name").startswith(INTERNAL_PREFIX),
            "is_churned": status == "churned",
            "is_active": status == "active",
            "is_kyc_stalled": status == "kyc_stalled",
            "days_as_customer": elapsed_whole_units(
                "org_created_at", tenure_end, "day"
            ),
            "is_bad_fit_campaign_org": F.col("signup_campaign_id")
            == settings.bad_fit_campaign_id,
        }
    )


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    """Flag active, migrated and grandfathered subscriptions."""
    subscriptions = stage(
        raw,
        "subscriptions",
        {"id": "subscription_id", **ORG_ID_RENAME},
        keep_raw={"upgraded_from_subscription_id": "raw_predecessor"},
    )
    return subscriptions.withColumns(
        {
            "is_active": F.col("status") == "active",
            "is_canceled": F.col("status") == "canceled",
            # Check the raw value: an unparseable predecessor id still indicates a migration.
            "is_migrated": F.col("raw_predecessor").isNotNull(),
            "is_grandfathered": F.col("custom_pricing_json").like(
                UNLIMITED_USAGE_PATTERN
            ),
            "started_month": period_start("started_at", "month"),
        }
    ).drop("raw_predecessor")


def stage_health_scores(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add red-band, dormancy, high churn risk and login decline flags to the weekly health snapshots."""
    return stage(
        raw, "customer_health_scores", {"id": "health_score_id", **ORG_ID_RENAME}
    ).withColumns(
        {
            "is_red_band": F.col("health_band") == "red",
            "is_sleeping": F.col("primary_risk_signal") == "sleeping",
            "is_high_churn_risk": F.col("churn_risk_score") >= settings.high_churn_risk,
            "shows_login_decline": (F.col("login_count_30d") < 5)
            & (F.col("days_since_last_login") > 14),
        }
    )


def stage_campaigns(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the 90-day churn rate reported by the marketing tool, and flag the bad-fit campaign."""
    campaigns = stage(
        raw,
        "marketing_campaigns",
        {"id": "campaign_id", "name": "campaign_name"},
        keep_raw={"churned_within_90d_count": "raw_churned"},
    )
    return campaigns.withColumns(
        {
            # Parse as a double: a count such as "12.0" is not a valid integer but should still yield a rate.
            "churn_rate_90d": F.try_divide(
                parse_column(campaigns, "raw_churned", DoubleType()), "signups_count"
            ),
            "is_bad_fit_campaign": F.col("campaign_id") == settings.bad_fit_campaign_id,
        }
    ).drop("raw_churned")
