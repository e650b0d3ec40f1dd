"""Cohort retention and churn survival analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import exact_sum, sum_or_zero
from tillmark.functions.dates import timestamp_literal, month_number, period_start
from tillmark.marts.campaign_churn import ACTIVATED_STATUSES
from tillmark.operators.series import fill_gaps
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint
from tillmark.warehouse import Warehouse


def payment_cohort_retention(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly payment retention, with cohorts based on the month of an org's first completed outbound payment."""
    last_month = period_start(timestamp_literal(as_of), "month")
    payments = facts.current_payments(
        Warehouse(spark, source),
        "org_id",
        "is_outbound",
        "is_completed",
        "amount_usd",
        period_start("completed_at", "month").alias("month"),
    )
    activity = checkpoint(
        payments.where("is_outbound AND is_completed AND org_id IS NOT NULL")
        .where(F.col("month") <= last_month)
        .groupBy("org_id", "month")
        .agg(exact_sum("amount_usd").alias("volume"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("org_id")))
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_orgs"), sum_or_zero("volume").alias("volume_usd")
        )
    )
    # Every org is active in its cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_orgs").over(Window.partitionBy("cohort_month"))
    return fill_gaps(
        activity,
        ["cohort_month"],
        "month",
        F.col("cohort_month"),
        last_month,
        "1 month",
    ).select(
        "cohort_month",
        (month_number("month") - month_number("cohort_month")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_orgs",
        "volume_usd",
        (F.col("active_orgs") / cohort_size).alias("retention"),
    )


def churn_survival_curves(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate Kaplan-Meier survival of activated customers per signup campaign, for each tenure day with churn.

    Orgs that have not churned are right-censored: they count as at risk only up to their current tenure.
    """
    orgs = facts.get_customers(
        Warehouse(spark, source, as_of),
        "signup_campaign_id",
        "account_status",
        "is_churned",
        "churned_at",
        F.col("days_as_customer").alias("tenure_day"),
    )
    # The windows run after aggregation, so each partition has one row per tenure day rather than per org.
    campaign_window = Window.partitionBy("signup_campaign_id")
    return (
        orgs.where(F.col("account_status").isin(*ACTIVATED_STATUSES))
        .where("tenure_day >= 0 AND NOT (is_churned AND churned_at IS NULL)")
        .groupBy("signup_campaign_id", "tenure_day")
        .agg(F.count("*").alias("last_seen"), F.count_if("is_churned").alias("churned"))
        .withColumn(
            "at_risk",
            F.sum("last_seen").over(campaign_window.orderBy(F.desc("tenure_day"))),
        )
        .where("churned > 0")
        .select(
            "signup_campaign_id",
            "tenure_day",
            "at_risk",
            "churned",
            F.product(1 - F.col("churned") / F.col("at_risk"))
            .over(campaign_window.orderBy("tenure_day"))
            .alias("survival"),
        )
    )
