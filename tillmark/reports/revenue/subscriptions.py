"""Subscription reports: plan migrations, lineage and usage overage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.catalog import ORG_SUMMARY
from tillmark.functions.amounts import exact_sum
from tillmark.functions.conditions import is_true
from tillmark.functions.dates import period_start
from tillmark.marts.dimensions import plan_attributes
from tillmark.marts.tables import read_mart
from tillmark.operators.graph import find_roots
from tillmark.operators.joins import join_lookup
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse


def plan_migration_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count migrations between plan tiers per quarter, with MRR before and after."""
    warehouse = Warehouse(spark, source)
    subscriptions = (
        warehouse["stg_subscriptions"]
        .join(plan_attributes(warehouse["plans"]), "plan_id", "left")
        .fillna(0.0, ["mrr_usd"])
    )
    predecessors = subscriptions.selectExpr(
        "subscription_id AS upgraded_from_subscription_id",
        "plan_tier AS from_tier",
        "mrr_usd AS mrr_before",
    )
    return (
        subscriptions.where("upgraded_from_subscription_id <> subscription_id")
        .join(predecessors, "upgraded_from_subscription_id")
        .groupBy(
            period_start("started_at", "quarter").alias("started_quarter"),
            "from_tier",
            F.col("plan_tier").alias("to_tier"),
        )
        .agg(
            F.count("*").alias("migration_count"),
            F.count_if(F.col("mrr_usd") > F.col("mrr_before")).alias("upgrade_count"),
            F.count_if(F.col("mrr_usd") < F.col("mrr_before")).alias("downgrade_count"),
            exact_sum("mrr_before").alias("mrr_before_usd"),
            exact_sum("mrr_usd").alias("mrr_after_usd"),
        )
    )


def subscription_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each subscription to the root of its upgrade chain, at any depth.

    A subscription whose chain contains a cycle is marked `is_circular` and has no root.
    """
    subscriptions = Warehouse(spark, source)["stg_subscriptions"]
    edges = subscriptions.selectExpr(
        "subscription_id AS node", "upgraded_from_subscription_id AS parent"
    ).join(subscriptions.selectExpr("subscription_id AS parent"), "parent", "left_semi")
    is_root = F.col("node").isNull()
    lineage = subscriptions.join(
        find_roots(edges), F.col("subscription_id") == F.col("node"), "left"
    ).select(
        "subscription_id",
        "org_id",
        F.when(is_root, F.col("subscription_id"))
        .otherwise(F.col("root"))
        .alias("root_subscription_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).alias("depth"),
    )
    root_attributes = subscriptions.selectExpr(
        "subscription_id AS root_subscription_id",
        "plan_id AS original_plan_id",
        "mrr_usd AS original_mrr_usd",
        "started_at AS original_started_at",
    )
    return join_lookup(
        lineage, root_attributes, ["root_subscription_id"], "left"
    ).withColumn("is_circular", F.col("root_subscription_id").isNull())


def grandfathered_overage(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the months in which a customer sent more payments than its current plan includes.

    `is_grandfathered` marks customers on unlimited-usage terms, who cannot be billed for the overage.
    If `target` is set, the stored org summary is read from that location.
    """
    warehouse = Warehouse(spark, source)
    usage = (
        facts.current_payments(
            warehouse, "org_id", "initiated_month", "is_outbound", "is_completed"
        )
        .where("is_outbound AND is_completed AND initiated_month IS NOT NULL")
        .groupBy("org_id", F.col("initiated_month").alias("usage_month"))
        .agg(F.count("*").alias("payment_count"))
    )
    overage = F.col("payment_count") - F.col("included_payments_count")
    return (
        usage.join(read_mart(warehouse, ORG_SUMMARY, target), "org_id")
        .where(F.col("payment_count") > F.col("included_payments_count"))
        .select(
            "org_id",
            "usage_month",
            "plan_tier",
            is_true("is_grandfathered").alias("is_grandfathered"),
            "included_payments_count",
            "payment_count",
            overage.alias("overage_count"),
            "mrr_usd",
            (F.col("mrr_usd") / F.col("payment_count")).alias("mrr_per_payment_usd"),
        )
    )
