"""Monthly recurring revenue (MRR) history. The org summary holds only current MRR."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import (
    difference,
    exact_sum,
    exact_sum_over,
    safe_divide,
    sum_or_zero,
)
from tillmark.functions.dates import timestamp_literal, period_start
from tillmark.operators.series import min_subquery, fill_gaps
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint
from tillmark.warehouse import Warehouse


def org_mrr_changes(subscriptions: DataFrame) -> DataFrame:
    """Return each org's `mrr` for every `mrr_month` in which one of its paid subscriptions starts or ends.

    A subscription counts from its start month (inclusive) to its cancellation month (exclusive).
    `previous` is the prior MRR, `change` is the delta, and `has_paid` indicates positive MRR in any
    earlier month. Only changes are kept, so the row count does not grow with customer tenure.
    """
    paid_subscriptions = subscriptions.where(
        "org_id IS NOT NULL AND started_at IS NOT NULL AND mrr_usd > 0"
    ).where("is_canceled IS NOT TRUE OR canceled_at IS NOT NULL")
    # Clamp the end to the start month so a subscription canceled before it started contributes no MRR.
    canceled_month = period_start("canceled_at", "month")
    end_month = F.when(
        canceled_month.isNotNull(), F.greatest(canceled_month, "started_month")
    )
    deltas = F.stack(
        F.lit(2), "started_month", "mrr_usd", end_month, -F.col("mrr_usd")
    ).alias("mrr_month", "step")

    org_window = Window.partitionBy("org_id").orderBy("mrr_month")
    preceding_window = org_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        paid_subscriptions.select("org_id", deltas)
        .where("mrr_month IS NOT NULL")
        .groupBy("org_id", "mrr_month")
        .agg(exact_sum("step").alias("step"))
        .select(
            "org_id",
            "mrr_month",
            F.round(exact_sum_over("step", org_window), 2).alias("mrr"),
        )
        .withColumns(
            {
                "previous": F.lag("mrr", default=0.0).over(org_window),
                "has_paid": F.zeroifnull(F.max("mrr").over(preceding_window)) > 0,
            }
        )
        .withColumn("change", difference("mrr", "previous"))
    )


def mrr_movements(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the monthly MRR waterfall: opening, new, reactivated, expansion, contraction, churned and closing."""
    current_mrr = F.col("mrr")
    previous_mrr = F.col("previous")
    movements = {
        "new_usd": (previous_mrr == 0) & ~F.col("has_paid"),
        "reactivated_usd": (previous_mrr == 0) & F.col("has_paid"),
        "expansion_usd": (previous_mrr > 0) & (current_mrr > previous_mrr),
        "contraction_usd": (current_mrr > 0) & (current_mrr < previous_mrr),
        "churned_usd": current_mrr == 0,
    }
    monthly_changes = (
        org_mrr_changes(Warehouse(spark, source)["stg_subscriptions"])
        .groupBy("mrr_month")
        .agg(
            *[
                sum_or_zero(F.when(condition, F.abs("change"))).alias(name)
                for name, condition in movements.items()
            ],
            exact_sum("change").alias("net_change"),
            (F.count_if(current_mrr > 0) - F.count_if(previous_mrr > 0)).alias(
                "net_orgs"
            ),
        )
    )
    return (
        _fill_missing_months(monthly_changes, as_of)
        .withColumn(
            "closing_usd", exact_sum_over("net_change", _cumulative_month_window())
        )
        .select(
            "mrr_month",
            difference("closing_usd", "net_change").alias("opening_usd"),
            *movements,
            "closing_usd",
            F.sum("net_orgs").over(_cumulative_month_window()).alias("paying_orgs"),
        )
    )


def net_revenue_retention(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Return monthly net and gross revenue retention for orgs that were paying `months` months earlier.

    Net retention includes expansion and can exceed 1. Gross retention caps each org at its baseline
    MRR, so it shows losses that expansion in other orgs would offset.
    """
    # Emit each change twice: in its own month for current MRR, and `months` later for baseline MRR.
    stacked_changes = F.stack(
        F.lit(2),
        "mrr_month",
        "change",
        F.lit(0.0),
        F.add_months("mrr_month", months),
        F.lit(0.0),
        "change",
    )
    org_window = Window.partitionBy("org_id").orderBy("mrr_month")
    current_mrr = F.col("now")
    baseline_mrr = F.col("then")
    metrics = {
        "base_usd": baseline_mrr,
        "net_retained_usd": F.when(baseline_mrr > 0, current_mrr).otherwise(0.0),
        "gross_retained_usd": F.least(current_mrr, baseline_mrr),
    }
    monthly_changes = (
        org_mrr_changes(Warehouse(spark, source)["stg_subscriptions"])
        .select("org_id", stacked_changes.alias("mrr_month", "now", "then"))
        .groupBy("org_id", "mrr_month")
        .agg(exact_sum(current_mrr).alias("now"), exact_sum(baseline_mrr).alias("then"))
        .withColumns(
            {
                "now": exact_sum_over(current_mrr, org_window),
                "then": exact_sum_over(baseline_mrr, org_window),
            }
        )
        .withColumns(
            {
                name: difference(expr, F.lag(expr, 1, 0.0).over(org_window))
                for name, expr in metrics.items()
            }
        )
        .groupBy("mrr_month")
        .agg(*[exact_sum(name).alias(name) for name in metrics])
    )
    return (
        _fill_missing_months(monthly_changes, as_of)
        .withColumns(
            {name: exact_sum_over(name, _cumulative_month_window()) for name in metrics}
        )
        .where("base_usd > 0")
        .withColumn("net_retention", safe_divide("net_retained_usd", "base_usd"))
        .withColumn("gross_retention", safe_divide("gross_retained_usd", "base_usd"))
    )


def _fill_missing_months(monthly_df: DataFrame, as_of: datetime) -> DataFrame:
    monthly_df = checkpoint(monthly_df)
    first_month = min_subquery(monthly_df, "mrr_month")
    last_month = period_start(timestamp_literal(as_of), "month")
    return fill_gaps(monthly_df, [], "mrr_month", first_month, last_month, "1 month")


def _cumulative_month_window() -> WindowSpec:
    """Return an unpartitioned cumulative window, which is safe because the input has one row per month."""
    return Window.orderBy("mrr_month")
