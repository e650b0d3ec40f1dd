"""Predict which customers will churn within 90 days."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.conditions import is_true
from tillmark.functions.scales import log_odds, clamped_log1p
from tillmark.learning import binary
from tillmark.learning.store import ModelStore
from tillmark.sources.reader import Source
from tillmark.storage.workspace import materialize, resolve_target
from tillmark.warehouse import Warehouse

HORIZON_DAYS = 90
# An org is a candidate if it has a health score in this window. Trends compare it with the preceding weeks.
RECENT_DAYS = 28
HISTORY_DAYS = 91

_NON_FEATURE_COLUMNS = ("org_id", "cutoff", "churned", "supplied_score")


def churn_prediction(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    train_at: date = date(2026, 1, 1),
    score_at: date = date(2026, 4, 1),
) -> DataFrame:
    """Train and save a churn model on customers as of `train_at`, then score customers as of `score_at`.

    The report in the model directory compares the model with the upstream risk score on the scored customers.
    """
    store = ModelStore(spark, resolve_target(spark, target), "churn_model")
    examples = materialize(
        build_churn_examples(Warehouse(spark, source), {train_at, score_at})
    )
    feature_cols = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    store.save(
        binary.train(
            examples.where(F.col("cutoff") == train_at),
            feature_cols,
            "churned",
            prior_strength=8,
        )
    )

    scored = binary.score(
        store.load(), examples.where(F.col("cutoff") == score_at), "churn_probability"
    )
    scored = materialize(
        scored.select("org_id", "churn_probability", "churned", "supplied_score")
    )
    score_cols = {"model": "churn_probability", "supplied": "supplied_score"}
    store.save_report(binary.backtest(scored, "churned", score_cols))
    return scored.drop("supplied_score")


def build_churn_examples(warehouse: Warehouse, cutoffs: Collection[date]) -> DataFrame:
    """Build one row per `cutoff` and customer active at that cutoff. Only the `churned` label uses later data."""
    exploded_cutoff = F.explode(F.lit(sorted(cutoffs))).alias("cutoff")
    days_to_churn = F.datediff("churned_at", "cutoff")
    ticket_features = (
        warehouse["stg_support_tickets"]
        .select("org_id", "created_at", "is_negative", exploded_cutoff)
        .where(F.datediff("cutoff", "created_at").between(1, HISTORY_DAYS))
        .groupBy("org_id", "cutoff")
        .agg(
            clamped_log1p(F.count("*")).alias("tickets"),
            clamped_log1p(F.count_if("is_negative")).alias("complaints"),
        )
    )
    orgs = facts.get_customers(
        warehouse,
        "org_created_at",
        "churned_at",
        "signup_source",
        "is_bad_fit_campaign_org",
    )
    return (
        _health_features(warehouse, cutoffs, exploded_cutoff)
        .join(ticket_features, ["org_id", "cutoff"], "left")
        .join(orgs, "org_id")
        .where(F.col("churned_at").isNull() | (days_to_churn >= 0))
        .withColumn("churned", is_true(days_to_churn < HORIZON_DAYS))
        .withColumn("tenure", clamped_log1p(F.datediff("cutoff", "org_created_at")))
        .drop("org_created_at", "churned_at")
    )


def _health_features(
    warehouse: Warehouse, cutoffs: Collection[date], exploded_cutoff: Column
) -> DataFrame:
    """Compute each health signal's latest value, recent mean and trend (recent mean minus earlier mean)."""
    signals = {
        "risk": log_odds("churn_risk_score"),
        "health": (F.col("health_score") - 50.0) / 15,
        "logins_7d": clamped_log1p("login_count_7d"),
        "logins_30d": clamped_log1p("login_count_30d"),
        "idle_days": clamped_log1p("days_since_last_login"),
        "payments": clamped_log1p("payments_count_30d"),
        "support": clamped_log1p("support_ticket_count_30d"),
    }
    age_days = F.datediff("cutoff", "score_date")
    is_recent = F.col("is_recent")

    def build_aggregates(name: str) -> list[Column]:
        value = F.col(name)
        recent_mean = F.avg(F.when(is_recent, value))
        return [
            F.max_by(value, F.when(value.isNotNull(), F.col("score_date"))).alias(
                f"{name}_latest"
            ),
            recent_mean.alias(f"{name}_recent"),
            (recent_mean - F.avg(F.when(~is_recent, value))).alias(f"{name}_trend"),
        ]

    return (
        facts.health_snapshots(
            warehouse,
            "churn_risk_score",
            *[expr.alias(name) for name, expr in signals.items()],
        )
        .where(
            F.col("score_date").between(
                min(cutoffs) - timedelta(HISTORY_DAYS), max(cutoffs)
            )
        )
        .select("*", exploded_cutoff)
        .where(age_days.between(1, HISTORY_DAYS))
        .withColumn("is_recent", age_days <= RECENT_DAYS)
        .groupBy("org_id", "cutoff")
        .agg(
            F.bool_or(is_recent).alias("is_candidate"),
            F.max_by("churn_risk_score", "score_date").alias("supplied_score"),
            *[aggregate for name in signals for aggregate in build_aggregates(name)],
        )
        .where("is_candidate")
        .drop("is_candidate")
    )
