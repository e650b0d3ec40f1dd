"""Assertions that the marts show known business patterns. A failure indicates bad data or a broken model.

An assertion passes when either side of its comparison is missing, because missing data is reported
by the column checks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.amounts import exact_mean, to_micros

MonthRange = tuple[date, date]


def cohort_churn_lift(
    campaigns: DataFrame, factor: float = 1.5, min_orgs: int = 20
) -> DataFrame:
    """Check that the bad-fit campaign's churn rate is at least `factor` times the mean of other sizeable campaigns."""
    rate = F.col("churn_rate_90d")
    is_flagged = F.col("is_bad_fit_campaign")
    in_baseline = ~is_flagged & (F.col("attributed_orgs") >= min_orgs)
    flagged_rate = F.when(is_flagged, rate)
    baseline_rate = F.when(in_baseline, rate)
    # Compare in integer micros so that a rate of exactly `factor` times the baseline passes.
    is_below_threshold = (
        F.min(to_micros(flagged_rate)) * F.count(baseline_rate)
        < F.sum(to_micros(baseline_rate)) * factor
    )
    return campaigns.agg(
        F.min(flagged_rate).alias("flagged_rate"),
        F.count_if(in_baseline).alias("baseline_campaigns"),
        exact_mean(baseline_rate).alias("baseline_rate"),
        _passed_unless(is_below_threshold),
    )


def chargeback_ramp(
    rates: DataFrame,
    early: MonthRange = (date(2025, 1, 1), date(2025, 6, 1)),
    late: MonthRange = (date(2026, 1, 1), date(2026, 6, 1)),
) -> DataFrame:
    """Check that the focus industry's mean monthly chargeback rate increased from `early` to `late`."""

    def mean_rate(months: MonthRange) -> Column:
        return exact_mean(
            F.when(F.col("txn_month").between(*months), F.col("chargeback_rate"))
        )

    return (
        rates.where("is_subscription_box")
        .agg(mean_rate(early).alias("early_rate"), mean_rate(late).alias("late_rate"))
        .select("*", _passed_unless(F.col("late_rate") <= F.col("early_rate")))
    )


def _passed_unless(failure_condition: Column) -> Column:
    return F.coalesce(~failure_condition, F.lit(True)).alias("passed")
