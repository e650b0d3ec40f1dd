"""Activation funnel mart: from registration through KYC checks to the first completed payment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from tillmark.functions.dates import timestamp_literal, elapsed_whole_units
from tillmark.staging.base import ORG_ID_RENAME, stage
from tillmark.staging.compliance import KYC_STEPS

_PROFILE_COLUMNS = (
    "org_id",
    "legal_name",
    "account_status",
    "signup_source",
    "plan_tier",
    "partner_short_code",
    "is_bad_fit_campaign_org",
    "org_created_at",
    "activated_at",
)

# Maps each duration column to its start and end timestamp columns.
_DURATION_COLUMNS = {
    "days_reg_to_activation": ("org_created_at", "activated_at"),
    "days_reg_to_first_pm": ("org_created_at", "first_pm_added_at"),
    "days_reg_to_first_payment": ("org_created_at", "first_payment_completed_at"),
    "days_pm_to_first_payment": ("first_pm_added_at", "first_payment_completed_at"),
}


def activation_funnel(
    summary: DataFrame,
    steps: DataFrame,
    payments: DataFrame,
    checks: DataFrame,
    payment_methods: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per customer org, excluding recent signups that have not had enough time to activate.

    Milestones are computed independently, so durations can be negative.
    """
    signup_cutoff = F.date_sub(
        timestamp_literal(as_of).cast("date"), settings.funnel_min_age_days
    )
    first_payment_method = (
        stage(payment_methods, "payment_methods", ORG_ID_RENAME)
        .groupBy("org_id")
        .agg(F.min("created_at").alias("first_pm_added_at"))
    )
    first_payment = (
        payments.where("is_outbound")
        .groupBy("org_id")
        .agg(
            F.min("initiated_at").alias("first_payment_initiated_at"),
            F.min(F.when(F.col("is_completed"), F.col("completed_at"))).alias(
                "first_payment_completed_at"
            ),
        )
    )
    return (
        summary.where(F.col("org_created_at").cast("date") <= signup_cutoff)
        .select(*_PROFILE_COLUMNS, "org_created_month")
        .join(_aggregate_kyc_progress(steps, checks), "org_id", "left")
        .join(first_payment_method, "org_id", "left")
        .join(first_payment, "org_id", "left")
        .withColumns(
            {
                "reached_legal_details_pass": F.col("passed_legal_details") == 1,
                "added_payment_method": F.col("first_pm_added_at").isNotNull(),
                "completed_first_payment": F.col(
                    "first_payment_completed_at"
                ).isNotNull(),
                **{
                    name: elapsed_whole_units(start, end, "day")
                    for name, (start, end) in _DURATION_COLUMNS.items()
                },
                "cohort_month": F.col("org_created_month"),
            }
        )
        .drop("org_created_month")
    )


def _aggregate_kyc_progress(steps: DataFrame, checks: DataFrame) -> DataFrame:
    """Return step pass flags and legal details outcomes for each org with at least one KYC step.

    Attempts are counted again for each duplicate of a check. Both sides are pre-aggregated to one row
    per check and the counts are multiplied, so duplicates never cause join fan-out.
    """
    passed_columns = [f"passed_{step}" for step in KYC_STEPS]
    is_legal_step = F.col("is_legal_details_step")
    step_stats = steps.groupBy("check_id").agg(
        *[
            F.count_if((F.col("step_name") == step) & F.col("passed")).alias(
                f"passed_{step}"
            )
            for step in KYC_STEPS
        ],
        F.min(F.when(is_legal_step & F.col("failed"), F.col("failure_reason"))).alias(
            "reason"
        ),
        F.count_if(is_legal_step).alias("attempts"),
    )
    check_orgs = checks.groupBy(F.col("id").alias("check_id")).agg(
        F.max("organization_id").alias("org_id"), F.count("*").alias("deliveries")
    )
    return (
        step_stats.join(check_orgs, "check_id")
        .groupBy("org_id")
        .agg(
            *[(F.sum(name) > 0).cast("bigint").alias(name) for name in passed_columns],
            F.min("reason").alias("legal_details_failure_reason"),
            F.sum(F.col("attempts") * F.col("deliveries")).alias(
                "legal_details_attempts"
            ),
        )
        .withColumn("had_legal_details_retry", F.col("legal_details_attempts") > 1)
    )
