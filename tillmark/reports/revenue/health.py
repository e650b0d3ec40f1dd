"""Customer health reports: MRR at risk, health band history and churn score calibration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.catalog import ORG_SUMMARY
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import exact_mean
from tillmark.functions.dates import timestamp_literal, period_start
from tillmark.marts.org_summary import BILLED_STATUSES
from tillmark.marts.tables import read_mart
from tillmark.operators.picks import latest_per_key
from tillmark.sources.reader import Source
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.workspace import resolve_target
from tillmark.warehouse import Warehouse

# Maps each risk reason to its flag column in the org summary.
RISK_REASONS = {
    "sleeping": "is_sleeping",
    "high_churn_risk": "is_high_churn_risk",
    "login_decline": "shows_login_decline",
}


def mrr_at_risk(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return an outreach list of paying orgs flagged for inactivity, declining logins or high churn risk.

    If `target` is set, the stored org summary is read from that location.
    """
    warehouse = Warehouse(spark, source)
    reasons = F.concat_ws(
        ",", *[F.when(F.col(flag), reason) for reason, flag in RISK_REASONS.items()]
    )
    at_risk = (
        read_mart(warehouse, ORG_SUMMARY, target)
        .where(
            F.col("account_status").isin(*BILLED_STATUSES)
            & (F.col("mrr_usd") > 0)
            & (reasons != "")
        )
        .select(
            "org_id",
            "plan_tier",
            "mrr_usd",
            "churn_risk_score",
            reasons.alias("reasons"),
            (F.col("mrr_usd") * F.col("churn_risk_score")).alias("expected_loss_usd"),
        )
    )
    last_payments = (
        facts.current_payments(warehouse, "org_id", "is_completed", "initiated_at")
        .where("is_completed")
        .groupBy("org_id")
        .agg(F.max("initiated_at").alias("last_payment_at"))
    )
    open_tickets = (
        warehouse["stg_support_tickets"]
        .where("is_resolved IS NOT TRUE")
        .groupBy("org_id")
        .agg(F.count("*").alias("open_tickets"))
    )
    outreach_orgs = at_risk.join(last_payments, "org_id", "left").join(
        open_tickets, "org_id", "left"
    )
    return outreach_orgs.fillna(0, ["open_tickets"])


def health_band_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each org's health band history as contiguous, non-overlapping periods (SCD Type 2)."""
    # An org has at most one snapshot per day here, so window partition size is bounded by the number of days.
    snapshot_window = Window.partitionBy("org_id").orderBy("score_date")
    period_window = Window.partitionBy("org_id").orderBy("valid_from")
    band_changed = ~F.col("health_band").eqNullSafe(
        F.lag("health_band").over(snapshot_window)
    )
    valid_to = F.lead("valid_from").over(period_window)
    history = (
        facts.health_snapshots(Warehouse(spark, source), "health_band", "health_score")
        .withColumn("changed", band_changed)
        .withColumn("run", F.count_if("changed").over(snapshot_window))
        .groupBy("org_id", "run", "health_band")
        .agg(
            F.min("score_date").alias("valid_from"),
            F.count("*").alias("snapshots"),
            F.min("health_score").alias("min_health_score"),
        )
        .select(
            "org_id",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            "health_band",
            F.lag("health_band").over(period_window).alias("previous_band"),
            "snapshots",
            "min_health_score",
        )
    )
    path = f"{resolve_target(spark, target)}/health_band_history"
    table = StoredTable(spark, path, TableLayout(cluster_by=("org_id", "valid_from")))
    table.replace(history)
    return table.read()


def health_band_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count month-over-month org transitions between health bands.

    An org's month-end band comes from its latest snapshot in that month. The org counts once per month,
    provided it has a snapshot in both that month and the previous one. The report shows whether red orgs
    recover and whether more green orgs are starting to decline.
    """
    scores = Warehouse(spark, source)["stg_customer_health_scores"].dropna(
        subset=["org_id", "score_date"]
    )
    order_cols = ["score_date", "health_score_id"]
    month = period_start("score_date", "month").alias("score_month")
    monthly_scores = scores.select(
        "org_id", month, *order_cols, "health_band", "health_score"
    )
    org_window = Window.partitionBy("org_id").orderBy("score_month")
    transitions = (
        latest_per_key(monthly_scores, ["org_id", "score_month"], order_cols)
        .withColumn(
            "before",
            F.lag(F.struct("score_month", "health_band", "health_score")).over(
                org_window
            ),
        )
        .where("add_months(before.score_month, 1) = score_month")
        .groupBy(
            "score_month",
            F.col("before.health_band").alias("from_band"),
            F.col("health_band").alias("to_band"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.avg(F.col("health_score") - F.col("before.health_score")).alias(
                "avg_score_change"
            ),
        )
    )
    from_band_total = F.sum("transition_count").over(
        Window.partitionBy("score_month", "from_band")
    )
    return transitions.withColumn(
        "transition_share", F.col("transition_count") / from_band_total
    )


def pre_churn_login_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return average logins and health scores of churned orgs, grouped by whole weeks before churn."""
    warehouse = Warehouse(spark, source)
    churned_orgs = (
        warehouse["stg_organizations"]
        .where("is_churned")
        .select("org_id", "churned_at")
    )
    snapshots = facts.health_snapshots(
        warehouse,
        "login_count_7d",
        "login_count_30d",
        "health_score",
        "shows_login_decline",
        "is_high_churn_risk",
    )
    days_to_churn = F.datediff(F.col("churned_at").cast("date"), "score_date")
    return (
        snapshots.join(churned_orgs, "org_id")
        .where(days_to_churn >= 0)
        .groupBy(F.floor(days_to_churn / 7).alias("weeks_before"))
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_distinct("org_id").alias("org_count"),
            F.avg("login_count_7d").alias("avg_logins_7d"),
            F.avg("login_count_30d").alias("avg_logins_30d"),
            F.avg("health_score").alias("avg_health_score"),
            (F.count_if("shows_login_decline") / F.count("*")).alias(
                "login_decline_share"
            ),
            (F.count_if("is_high_churn_risk") / F.count("*")).alias("high_risk_share"),
        )
    )


def churn_score_calibration(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_days: int = 90,
) -> DataFrame:
    """Return the observed churn rate within `horizon_days` for ten equal-width bins of the supplied risk score.

    Precision and recall use the bin's lower edge as the alert threshold. Only snapshots whose
    horizon has elapsed by `as_of` are included.
    """
    warehouse = Warehouse(spark, source)
    orgs = warehouse["stg_organizations"].select("org_id", "churned_at")
    score = F.col("churn_risk_score")
    days_to_churn = F.datediff(F.col("churned_at").cast("date"), "score_date")
    # Compare against each bin edge so 0.7 stays in bin 7. Multiplying by ten risks floating-point error.
    score_bin = sum((score >= edge / 10).cast("bigint") for edge in range(1, 10))
    bins = (
        facts.health_snapshots(warehouse, score)
        .where(
            score.isNotNull()
            & (
                F.datediff(timestamp_literal(as_of).cast("date"), "score_date")
                >= horizon_days
            )
        )
        .join(orgs, "org_id")
        .where(F.col("churned_at").isNull() | (days_to_churn >= 0))
        .groupBy(score_bin.alias("score_bin"))
        .agg(
            F.count("*").alias("snapshot_count"),
            F.count_if(days_to_churn < horizon_days).alias("hit_count"),
            exact_mean(score).alias("mean_score"),
        )
    )
    # Unpartitioned windows are safe here because the input has at most ten rows.
    alert_window = Window.orderBy(F.desc("score_bin"))
    total_window = alert_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("hit_count").over(alert_window)
    return bins.withColumns(
        {
            "hit_rate": F.col("hit_count") / F.col("snapshot_count"),
            "alert_precision": true_positives
            / F.sum("snapshot_count").over(alert_window),
            "alert_recall": F.try_divide(
                true_positives, F.sum("hit_count").over(total_window)
            ),
        }
    )
