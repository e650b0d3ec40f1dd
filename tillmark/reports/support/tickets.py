"""Support ticket reports: spike detection, release impact and daily backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.dates import elapsed, timestamp_literal, period_start
from tillmark.operators.series import min_subquery, fill_gaps, trailing_days_window
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint
from tillmark.warehouse import Warehouse


def ticket_spike_detection(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 28,
    min_tickets: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Return daily ticket counts per feature area, with the trailing mean and the most frequently linked release.

    A day is flagged as a spike if its count is at least `min_tickets` and more than `factor` times the mean.
    """
    tickets = Warehouse(spark, source)["stg_support_tickets"].select(
        "feature_area",
        period_start("created_at", "day").alias("ticket_date"),
        "org_id",
        "linked_release_id",
    )
    # Grouping sets compute the per-org and per-release counts in a single pass.
    daily_keys = ["feature_area", "ticket_date"]
    partial_counts = tickets.groupingSets(
        [[*daily_keys, "org_id"], [*daily_keys, "linked_release_id"]],
        *daily_keys,
        "org_id",
        "linked_release_id",
    ).agg(
        F.count("*").alias("tickets"), (F.grouping("org_id") == 0).alias("is_org_row")
    )
    release_tickets = F.when(
        F.col("linked_release_id").isNotNull(), F.struct("tickets", "linked_release_id")
    )
    daily_counts = (
        partial_counts.where("ticket_date IS NOT NULL")
        .groupBy(*daily_keys)
        .agg(
            F.sum(F.when(F.col("is_org_row"), F.col("tickets"))).alias("ticket_count"),
            F.count("org_id").alias("org_count"),
            F.max(release_tickets).alias("blamed"),
        )
    )
    count = F.col("ticket_count")
    trailing_sum = F.zeroifnull(
        F.sum(count).over(
            trailing_days_window(["feature_area"], "ticket_date", baseline_days, lag=1)
        )
    )
    return daily_counts.select(
        *daily_keys,
        count,
        "org_count",
        (trailing_sum / baseline_days).alias("baseline"),
        (
            (count >= min_tickets) & (count * baseline_days > trailing_sum * factor)
        ).alias("is_spike"),
        F.col("blamed.linked_release_id").alias("top_release_id"),
        F.zeroifnull("blamed.tickets").alias("top_release_tickets"),
    )


def release_incident_impact(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_days: int = 90,
) -> DataFrame:
    """Return the support load and subsequent customer churn for each release with linked tickets.

    An org is affected from its first linked ticket. It is observed once `horizon_days` have passed since
    then, and lost if it churned in that window. Only observed customers count as lost or retained, so `loss_rate`
    is null for a release that is too recent to evaluate. Tickets created at or after `as_of` are excluded.
    """
    warehouse = Warehouse(spark, source)
    days_to_churn = elapsed("first_ticket_at", "churned_at", "day")
    was_customer = F.col("first_ticket_at").isNotNull() & F.coalesce(
        days_to_churn >= 0, F.lit(True)
    )
    is_affected = F.col("is_customer_org") & was_customer
    is_observed = is_affected & (
        elapsed("first_ticket_at", timestamp_literal(as_of), "day") >= horizon_days
    )
    return (
        warehouse["stg_support_tickets"]
        .where("linked_release_id IS NOT NULL")
        .where(
            F.isnull("created_at") | (F.col("created_at") < timestamp_literal(as_of))
        )
        .groupBy(F.col("linked_release_id").alias("release_id"), "org_id")
        .agg(
            F.min("created_at").alias("first_ticket_at"),
            F.count("*").alias("ticket_count"),
            F.count_if("escalated").alias("escalated_count"),
            F.count_if("sla_breached").alias("sla_breached_count"),
        )
        .join(warehouse["stg_organizations"], "org_id", "left")
        .groupBy("release_id")
        .agg(
            F.min("first_ticket_at").alias("first_ticket_at"),
            *[
                F.sum(name).alias(name)
                for name in ("ticket_count", "escalated_count", "sla_breached_count")
            ],
            F.count_if(is_affected).alias("affected_customers"),
            F.count_if(is_observed).alias("observed_customers"),
            F.count_if(is_observed & (days_to_churn < horizon_days)).alias(
                "lost_customers"
            ),
        )
        .withColumn("loss_rate", F.try_divide("lost_customers", "observed_customers"))
    )


def support_backlog_daily(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    aged_after_days: int = 7,
) -> DataFrame:
    """Count open and aged tickets by priority at the end of every full day before `as_of`.

    Each ticket is unpivoted into a few dated events, and the backlog is computed as a running total,
    so the cost does not grow with how long tickets stay open.
    """
    last_day = F.date_sub(timestamp_literal(as_of).cast("date"), 1)
    opened_on = F.col("opened_on")
    closed_on = F.col("closed_on")
    ended_on = F.when(closed_on.isNotNull(), F.greatest(closed_on, opened_on))
    aged_on = F.date_add(opened_on, aged_after_days)
    event_dates = {
        "opened": opened_on,
        "ended": ended_on,
        "became_aged": F.when(ended_on.isNull() | (ended_on > aged_on), aged_on),
        "ended_aged": F.when(ended_on > aged_on, ended_on),
    }
    daily_counts = checkpoint(
        Warehouse(spark, source)["stg_support_tickets"]
        .select(
            "priority",
            period_start("created_at", "day").alias("opened_on"),
            period_start(F.coalesce("resolved_at", "closed_at"), "day").alias(
                "closed_on"
            ),
        )
        .where(opened_on <= last_day)
        .withColumns(event_dates)
        .unpivot("priority", list(event_dates), "event", "date_day")
        .where("date_day IS NOT NULL")
        .groupBy("priority", "date_day")
        .agg(*[F.count_if(F.col("event") == name).alias(name) for name in event_dates])
    )
    cumulative_window = Window.partitionBy("priority").orderBy("date_day")
    return fill_gaps(
        daily_counts,
        ["priority"],
        "date_day",
        min_subquery(daily_counts, "date_day"),
        last_day,
    ).select(
        "priority",
        "date_day",
        "opened",
        "ended",
        F.sum(F.col("opened") - F.col("ended"))
        .over(cumulative_window)
        .alias("backlog"),
        F.sum(F.col("became_aged") - F.col("ended_aged"))
        .over(cumulative_window)
        .alias("aged_backlog"),
    )
