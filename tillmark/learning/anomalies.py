"""Rank payments for risk review by how anomalous they are relative to each org's payment history."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.dates import elapsed
from tillmark.functions.scales import clamped_log1p
from tillmark.operators.histories import with_history_features
from tillmark.operators.ordered import (
    max_aggregate,
    min_aggregate,
    row_count,
    with_running_aggregates,
    total,
)
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse

HOURS_PER_PART_OF_DAY = 4

# How long a payee, rail or time of day counts as new, so that a burst of payments cannot become its own baseline.
NOVELTY_WINDOW_HOURS = 24

# Pseudo-count for a unit-variance prior on log amounts. Prevents false positives for orgs with little history.
_PRIOR_PAYMENTS = 2
# Minimum standard deviation of log amounts, so that a one-cent deviation from a fixed fee is not flagged.
_MIN_SPREAD = 0.1
# Log amounts are quantized to integer thousandths, so that their sums do not depend on partitioning.
_STEPS = 1000


def payment_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each current payment by the surprisal of its amount, payee, rail and timing.

    Surprisal is approximately -ln(probability) given the org's earlier payments: 0 is routine, 3 is one in
    twenty. Timing covers the time of day and the gap since the previous payment. `anomaly_score` is the sum
    of the components, `main_reason` names the largest, and `review_rank` is the position in the review queue.
    Later payments never change a score. Missing values and an org's first payment have zero surprisal.
    """
    payments = facts.current_payments(
        Warehouse(spark, source),
        "org_id",
        "initiated_at",
        "amount_usd",
        F.col("counterparty_id").alias("payee"),
        F.col("delivery_method_id").alias("rail"),
        F.floor(F.hour("initiated_at") / HOURS_PER_PART_OF_DAY).alias("hours"),
        F.when(
            F.col("amount_usd").isNotNull(),
            F.rint(clamped_log1p("amount_usd") * _STEPS),
        ).alias("size"),
    )
    log_amount = F.col("size")
    initiated_at = F.col("initiated_at")
    aggs = {
        "sizes": total(log_amount.isNotNull().cast("long")),
        "size_sum": total(log_amount),
        "size_squares": total(log_amount * log_amount),
        "first_at": min_aggregate(initiated_at),
        "previous_at": max_aggregate(initiated_at),
    }
    features = with_history_features(
        payments,
        "org_id",
        "initiated_at",
        "payment_id",
        aggs,
        ["payee", "rail", "hours"],
    )

    surprisals = {
        "amount": _amount_surprisal(),
        "payee": _categorical_surprisal("payee"),
        "rail": _categorical_surprisal("rail"),
        "timing": F.zeroifnull(_categorical_surprisal("hours"))
        + F.zeroifnull(_velocity_surprisal()),
    }
    score_columns = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    max_score = F.greatest(*score_columns.values())
    reasons = [
        F.when((max_score > 0) & (column == max_score), reason)
        for reason, column in score_columns.items()
    ]
    scored = features.select(
        "payment_id",
        "org_id",
        "initiated_at",
        "amount_usd",
        *[
            F.round(
                F.greatest(F.when(F.col("org_id").isNotNull(), value), F.lit(0.0)), 6
            ).alias(f"{reason}_surprise")
            for reason, value in surprisals.items()
        ],
    ).withColumns(
        {
            "anomaly_score": sum(score_columns.values()),
            "main_reason": F.coalesce(*reasons),
        }
    )
    ranked = with_running_aggregates(
        scored,
        [],
        [F.desc("anomaly_score"), "payment_id"],
        before={"review_rank": row_count()},
    )
    return ranked.withColumn("review_rank", F.col("review_rank") + 1)


def _amount_surprisal() -> Column:
    """Score the log amount by its two-sided logistic tail probability. The tails are heavier than a normal's."""
    mean = F.try_divide("size_sum", "sizes")
    sum_squared_deviations = (
        F.col("size_squares") - mean * F.col("size_sum")
    ) / _STEPS**2
    variance = (sum_squared_deviations + _PRIOR_PAYMENTS) / (
        F.col("sizes") + _PRIOR_PAYMENTS - 1
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(_MIN_SPREAD**2)))
    scaled_deviation = (
        F.abs(F.col("size") - mean) / _STEPS / stddev * (math.pi / math.sqrt(3))
    )
    return scaled_deviation + F.log1p(F.exp(-scaled_deviation)) - math.log(2)


def _categorical_surprisal(column: str) -> Column:
    """Score a new value by how rare new values have been, and a known value by its rarity relative to the average."""
    mean_frequency = F.try_divide(f"{column}_events", f"{column}_values")
    is_new = (F.col(f"{column}_uses") == 0) | (
        elapsed(f"{column}_since", "initiated_at", "hour") < NOVELTY_WINDOW_HOURS
    )
    is_initial_value = (
        elapsed("first_at", f"{column}_since", "hour") < NOVELTY_WINDOW_HOURS
    )
    novelty = F.when(
        is_new & ~is_initial_value.eqNullSafe(True), F.log1p(mean_frequency)
    )
    return F.when(
        F.col(column).isNotNull(),
        F.coalesce(novelty, F.log(F.try_divide(mean_frequency, f"{column}_uses"))),
    )


def _velocity_surprisal() -> Column:
    """Score the probability of a gap this short (minimum one minute) under Poisson arrivals at the org's past rate."""
    mean_gap = F.try_divide(
        elapsed("first_at", "previous_at", "minute"), F.col("hours_events") - 1
    )
    gap = elapsed("previous_at", "initiated_at", "minute")
    gap_ratio = F.try_divide(F.when(gap < 1, 1.0).otherwise(gap), mean_gap)
    # Double the probability, so that gaps at or above the median score as routine.
    return -F.log(-2 * F.expm1(-gap_ratio))
