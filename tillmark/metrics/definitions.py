"""Definitions of the 25 named metrics, grouped into one set per mart.

Means are computed at the mart's row grain. If those rows are already averages or rates, the result
is an unweighted mean of them rather than a pooled value.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark import catalog
from tillmark.functions.amounts import exact_mean, exact_sum


@dataclass(frozen=True)
class Metric:
    aggregate: Callable[[str], Column]
    column: str
    label: str


@dataclass(frozen=True)
class MetricSet:
    """The metrics and dimensions of one mart. `grain` is the finest time grain the mart supports."""

    mart: str
    entity: str
    time_column: str
    grain: str
    dimensions: tuple[str, ...]
    metrics: Mapping[str, Metric]


ORG = MetricSet(
    catalog.ORG_SUMMARY,
    entity="org_id",
    time_column="org_created_month",
    grain="month",
    dimensions=(
        "account_status",
        "plan_tier",
        "partner_short_code",
        "industry_name",
        "health_band",
        "is_churned",
        "is_sleeping",
        "is_bad_fit_campaign_org",
    ),
    metrics={
        "org_count": Metric(F.count, "org_id", "Customer orgs"),
        "total_mrr": Metric(exact_sum, "mrr_usd", "Total MRR (USD)"),
        "total_arr": Metric(exact_sum, "arr_usd", "Total ARR (USD)"),
        "avg_mrr_per_org": Metric(exact_mean, "mrr_usd", "Mean MRR per org (USD)"),
        "avg_health_score": Metric(F.avg, "health_score", "Mean health score"),
        "avg_churn_risk": Metric(exact_mean, "churn_risk_score", "Mean churn risk"),
    },
)

CAMPAIGN = MetricSet(
    catalog.CAMPAIGN_CHURN,
    entity="campaign_id",
    time_column="campaign_start_date",
    grain="day",
    dimensions=("channel", "campaign_type", "is_bad_fit_campaign"),
    metrics={
        "total_campaign_spend": Metric(exact_sum, "spend_usd", "Campaign spend (USD)"),
        "total_attributed_orgs": Metric(
            F.sum, "attributed_orgs", "Orgs attributed to campaigns"
        ),
        "total_churned_within_90d": Metric(
            F.sum, "churned_within_90d", "Attributed orgs lost within 90 days"
        ),
        "avg_churn_rate_90d": Metric(
            exact_mean, "churn_rate_90d", "Mean 90-day churn rate of campaigns"
        ),
        "avg_cac": Metric(exact_mean, "cac_usd", "Mean acquisition cost (USD)"),
    },
)

CHARGEBACK = MetricSet(
    catalog.CHARGEBACK_RATE,
    entity="industry_month_key",
    time_column="txn_month",
    grain="month",
    dimensions=("industry_name", "sector", "is_subscription_box"),
    metrics={
        "total_approved_sales": Metric(
            F.sum, "approved_sale_count", "Approved card sales"
        ),
        "total_chargebacks": Metric(F.sum, "chargeback_count", "Chargebacks received"),
        "total_chargeback_losses": Metric(
            exact_sum, "lost_amount_usd", "Amount lost to chargebacks"
        ),
        "avg_chargeback_rate": Metric(
            exact_mean, "chargeback_rate", "Mean chargeback rate of industries"
        ),
    },
)

INTERCHANGE = MetricSet(
    catalog.CARD_INTERCHANGE,
    entity="processor_month_key",
    time_column="txn_month",
    grain="month",
    dimensions=("processor_name", "mcc_category", "plan_tier", "partner_short_code"),
    metrics={
        "total_card_txn_count": Metric(F.sum, "txn_count", "Card sales attempted"),
        "total_card_volume": Metric(exact_sum, "volume_usd", "Card volume (USD)"),
        "total_interchange_cost": Metric(
            exact_sum, "total_interchange_usd", "Interchange cost (USD)"
        ),
        "avg_interchange_bps": Metric(
            exact_mean, "avg_interchange_bps", "Mean interchange rate (bps)"
        ),
        "avg_helios_volume_share": Metric(
            exact_mean, "helios_volume_share", "Mean share of the focus processor"
        ),
    },
)

SUPPORT = MetricSet(
    catalog.SUPPORT_LOAD,
    entity="feature_week_key",
    time_column="ticket_week",
    grain="week",
    dimensions=("feature_area", "category", "priority", "channel", "in_spike_window"),
    metrics={
        "total_support_tickets": Metric(F.sum, "ticket_count", "Tickets opened"),
        "total_resolved_tickets": Metric(F.sum, "resolved_count", "Tickets resolved"),
        "sla_breach_count": Metric(
            F.sum, "sla_breached_count", "Tickets that breached their SLA"
        ),
        "avg_hours_to_resolve": Metric(
            exact_mean, "avg_hours_to_resolve", "Mean hours to resolution"
        ),
        "avg_csat_score": Metric(exact_mean, "avg_csat", "Mean satisfaction (1 to 5)"),
    },
)

METRIC_SETS = (ORG, CAMPAIGN, CHARGEBACK, INTERCHANGE, SUPPORT)
