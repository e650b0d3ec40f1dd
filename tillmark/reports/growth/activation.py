"""Activation funnel reports: drop-off and conversion between signup and first payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.catalog import ACTIVATION_FUNNEL
from tillmark.functions.aggregates import most_frequent
from tillmark.functions.conditions import is_true
from tillmark.marts.tables import read_mart
from tillmark.operators.joins import join_lookup
from tillmark.operators.medians import counts_and_median
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse


def kyc_step_dropoff(spark: SparkSession, source: Source) -> DataFrame:
    """Return attempt and pass counts, drop-off rate and top failure reason per signup source and KYC step."""
    warehouse = Warehouse(spark, source)
    checks = facts.get_kyc_checks(warehouse).join(
        facts.get_customers(warehouse, "signup_source"), "org_id"
    )
    reason = F.when(F.col("failed"), F.col("failure_reason")).alias("reason")
    steps = facts.get_kyc_steps(
        warehouse, "check_id", "step_name", "step_order", "started_at", "passed", reason
    )
    attempts = join_lookup(steps.where("step_order IS NOT NULL"), checks, ["check_id"])

    # Grouping sets aggregate by org and by reason in one pass. Only the per-org rows have an `org_id`.
    step_keys = ["signup_source", "step_name", "step_order"]
    attempt_order = F.struct(F.col("started_at").isNull(), "started_at", "step_id")
    subtotals = attempts.groupingSets(
        [[*step_keys, "org_id"], [*step_keys, "reason"]], *step_keys, "org_id", "reason"
    ).agg(
        F.count("*").alias("attempts"),
        F.bool_or("passed").alias("ever_passed"),
        F.min_by("passed", attempt_order).alias("passed_first"),
    )
    is_org_row = F.col("org_id").isNotNull()
    orgs_attempted = F.count_if(is_org_row)
    orgs_passed = F.count_if(is_org_row & F.col("ever_passed"))
    return subtotals.groupBy(*step_keys).agg(
        F.sum(F.when(is_org_row, F.col("attempts"))).alias("attempt_count"),
        orgs_attempted.alias("orgs_attempted"),
        orgs_passed.alias("orgs_passed"),
        F.count_if(is_org_row & F.col("passed_first")).alias("orgs_passed_first_try"),
        ((orgs_attempted - orgs_passed) / orgs_attempted).alias("dropoff_rate"),
        most_frequent("reason", "attempts").alias("top_failure_reason"),
    )


def activation_cohort_conversion(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return org counts per funnel stage and median days to first payment, by signup month and partner.

    Each stage requires the previous ones. Orgs that paid with an earlier stage missing count as `paid_out_of_order`.
    If `target` is set, the stored mart is read from that location.
    """
    passed_legal = is_true("reached_legal_details_pass")
    ready_to_pay = passed_legal & F.col("added_payment_method")
    has_paid = F.col("completed_first_payment")
    stages = {
        "registered": F.lit(True),
        "passed_legal": passed_legal,
        "added_method": ready_to_pay,
        "paid": has_paid & ready_to_pay,
        "paid_out_of_order": has_paid & ~ready_to_pay,
    }
    cohort_keys = ["cohort_month", "partner_short_code"]
    funnel = read_mart(Warehouse(spark, source), ACTIVATION_FUNNEL, target)
    return counts_and_median(
        funnel, cohort_keys, stages, F.col("days_reg_to_first_payment"), "median"
    ).select(
        *cohort_keys,
        *stages,
        ((F.col("paid") + F.col("paid_out_of_order")) / F.col("registered")).alias(
            "activation_rate"
        ),
        F.col("median").alias("median_days_to_first_payment"),
    )
