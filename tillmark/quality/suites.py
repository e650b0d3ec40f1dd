"""Data quality check suites for the sources, staging models and marts."""

from collections.abc import Collection

from tillmark.catalog import (
    ACTIVATION_FUNNEL,
    CAMPAIGN_CHURN,
    CARD_INTERCHANGE,
    CHARGEBACK_RATE,
    ORG_SUMMARY,
)
from tillmark.quality.assertions import chargeback_ramp, cohort_churn_lift
from tillmark.quality.checks import (
    WARN,
    AcceptedValues,
    AnyCheck,
    Assertion,
    NotNull,
    Unique,
)
from tillmark.staging.compliance import KYC_STEPS

# Accepted values for each status and type column.
ACCOUNT_STATUSES = (
    "active",
    "past_due",
    "suspended",
    "churned",
    "trial",
    "trial_expired",
    "kyc_stalled",
)
BILL_STATUSES = (
    "received",
    "pending_approval",
    "pending",
    "approved",
    "scheduled",
    "paid",
    "voided",
    "disputed",
    "canceled",
    "rejected",
)
INVOICE_STATUSES = (
    "draft",
    "sent",
    "viewed",
    "paid",
    "overdue",
    "voided",
    "write_off",
    "partially_paid",
    "canceled",
    "uncollectible",
)
PAYMENT_STATUSES = (
    "scheduled",
    "initiated",
    "processing",
    "completed",
    "failed",
    "canceled",
    "returned",
    "refunded",
)
PAYMENT_DIRECTIONS = ("outbound", "inbound")
CARD_TYPES = ("sale", "refund", "void", "auth", "capture")
CARD_OUTCOMES = ("approved", "declined")
CHARGEBACK_REASONS = ("fraud", "consumer_dispute", "authorization", "processing_error")
SCREENING_OUTCOMES = ("clear", "potential_match", "confirmed_match")
SUBSCRIPTION_STATUSES = ("trialing", "active", "past_due", "paused", "canceled")
STEP_STATUSES = ("passed", "failed")
SENTIMENTS = ("positive", "neutral", "negative")
PRIORITIES = ("low", "medium", "high", "urgent")
HEALTH_BANDS = ("green", "yellow", "red")
CAMPAIGN_TYPES = (
    "paid_search",
    "paid_social",
    "referral",
    "partner",
    "outbound",
    "content",
)
PLAN_TIERS = (
    "trial",
    "starter",
    "growth",
    "growth_2025",
    "business",
    "enterprise",
    "legacy_2023",
)


def primary_key_checks(table: str, column: str = "id") -> tuple[AnyCheck, ...]:
    """Return the uniqueness and not-null checks for a primary key column."""
    return Unique(table, column), NotNull(table, column)


SOURCE_CHECKS = (
    *primary_key_checks("organizations"),
    NotNull("organizations", "partner_id"),
    NotNull("organizations", "current_plan_id"),
    AcceptedValues("organizations", "account_status", ACCOUNT_STATUSES, severity=WARN),
    *primary_key_checks("users"),
    NotNull("users", "primary_organization_id"),
    *primary_key_checks("counterparties"),
    NotNull("counterparties", "organization_id"),
    *primary_key_checks("registry_counterparties"),
    *primary_key_checks("bills"),
    NotNull("bills", "organization_id"),
    AcceptedValues("bills", "status", BILL_STATUSES, severity=WARN),
    *primary_key_checks("invoices"),
    AcceptedValues("invoices", "status", INVOICE_STATUSES, severity=WARN),
    *primary_key_checks("payments"),
    NotNull("payments", "amount_usd"),
    AcceptedValues("payments", "direction", PAYMENT_DIRECTIONS),
    AcceptedValues("payments", "status", PAYMENT_STATUSES, severity=WARN),
    *primary_key_checks("card_transactions"),
    AcceptedValues("card_transactions", "transaction_type", CARD_TYPES),
    AcceptedValues("card_transactions", "outcome", CARD_OUTCOMES),
    *primary_key_checks("chargebacks"),
    AcceptedValues("sanctions_screenings", "outcome", SCREENING_OUTCOMES),
    *primary_key_checks("support_tickets"),
    *primary_key_checks("subscriptions"),
    AcceptedValues("subscriptions", "status", SUBSCRIPTION_STATUSES, severity=WARN),
)

STAGING_CHECKS = (
    *primary_key_checks("stg_organizations", "org_id"),
    AcceptedValues("stg_organizations", "account_status", ACCOUNT_STATUSES),
    *primary_key_checks("stg_payments", "payment_id"),
    NotNull("stg_payments", "amount_usd"),
    AcceptedValues("stg_payments", "direction", PAYMENT_DIRECTIONS),
    *primary_key_checks("stg_card_transactions", "card_transaction_id"),
    AcceptedValues("stg_card_transactions", "transaction_type", CARD_TYPES),
    *primary_key_checks("stg_chargebacks", "chargeback_id"),
    AcceptedValues("stg_chargebacks", "reason_category", CHARGEBACK_REASONS),
    *primary_key_checks("stg_subscriptions", "subscription_id"),
    NotNull("stg_subscriptions", "mrr_usd"),
    AcceptedValues("stg_subscriptions", "status", SUBSCRIPTION_STATUSES),
    *primary_key_checks("stg_customer_health_scores", "health_score_id"),
    NotNull("stg_customer_health_scores", "health_score"),
    NotNull("stg_customer_health_scores", "churn_risk_score"),
    AcceptedValues("stg_customer_health_scores", "health_band", HEALTH_BANDS),
    *primary_key_checks("stg_kyc_check_steps", "step_id"),
    AcceptedValues("stg_kyc_check_steps", "step_name", KYC_STEPS),
    AcceptedValues("stg_kyc_check_steps", "status", STEP_STATUSES),
    *primary_key_checks("stg_sanctions_screenings", "screening_id"),
    AcceptedValues("stg_sanctions_screenings", "outcome", SCREENING_OUTCOMES),
    *primary_key_checks("stg_support_tickets", "ticket_id"),
    AcceptedValues("stg_support_tickets", "sentiment", SENTIMENTS),
    AcceptedValues("stg_support_tickets", "priority", PRIORITIES),
    *primary_key_checks("stg_marketing_campaigns", "campaign_id"),
    AcceptedValues("stg_marketing_campaigns", "campaign_type", CAMPAIGN_TYPES),
)

MART_CHECKS = (
    *primary_key_checks(ORG_SUMMARY, "org_id"),
    NotNull(ORG_SUMMARY, "mrr_usd"),
    NotNull(ORG_SUMMARY, "health_score", severity=WARN),
    AcceptedValues(ORG_SUMMARY, "account_status", ACCOUNT_STATUSES, severity=WARN),
    AcceptedValues(ORG_SUMMARY, "plan_tier", PLAN_TIERS, severity=WARN),
    *primary_key_checks(CAMPAIGN_CHURN, "campaign_id"),
    NotNull(CAMPAIGN_CHURN, "churn_rate_90d", severity=WARN),
    Assertion(CAMPAIGN_CHURN, "churn_rate_90d", "cohort_churn_lift", cohort_churn_lift),
    *primary_key_checks(ACTIVATION_FUNNEL, "org_id"),
    NotNull(CARD_INTERCHANGE, "avg_interchange_bps"),
    NotNull(CARD_INTERCHANGE, "helios_volume_share"),
    NotNull(CHARGEBACK_RATE, "chargeback_rate"),
    Assertion(CHARGEBACK_RATE, "chargeback_rate", "chargeback_ramp", chargeback_ramp),
)


def get_checks_for(tables: Collection[str]) -> list[AnyCheck]:
    """Return the checks declared for the given sources and models."""
    return [
        check
        for check in (*SOURCE_CHECKS, *STAGING_CHECKS, *MART_CHECKS)
        if check.table in tables
    ]
