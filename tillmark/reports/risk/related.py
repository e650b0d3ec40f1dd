"""Detection of duplicate payments, related card transactions and linked orgs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.amounts import difference, sum_or_zero
from tillmark.functions.conditions import is_true
from tillmark.functions.dates import elapsed, elapsed_whole_units
from tillmark.operators.frames import union_all
from tillmark.operators.graph import connected_components, find_roots
from tillmark.operators.joins import join_lookup, with_group_aggregates
from tillmark.operators.ordered import max_aggregate, with_running_aggregates
from tillmark.sources.reader import Source
from tillmark.storage.workspace import materialize
from tillmark.warehouse import Warehouse

# Statuses of pending or completed payments.
LIVE_PAYMENT_STATUSES = ("scheduled", "initiated", "processing", "completed")
# Account statuses that warrant a review of other accounts sharing the same users.
FLAGGED_ACCOUNT_STATUSES = ("suspended", "kyc_stalled")

AMOUNT_TOLERANCE_USD = 0.005


def duplicate_payment_suspects(
    spark: SparkSession, source: Source, within_hours: float = 24
) -> DataFrame:
    """Find outbound payments that repeat the same org, payee, currency and amount within `within_hours`.

    Each is paired only with the immediately preceding match, so n matching payments produce n - 1 rows.
    """
    match_keys = ["org_id", "counterparty_id", "currency_code", "amount"]
    is_eligible = (
        F.col("is_outbound")
        & F.col("status").isin(*LIVE_PAYMENT_STATUSES)
        & (F.col("amount") > 0)
    )
    payments = (
        facts.current_payments(
            Warehouse(spark, source),
            *match_keys,
            "initiated_at",
            is_eligible.alias("eligible"),
        )
        .where("eligible")
        .drop("eligible")
        .dropna()
    )
    order_cols = ["initiated_at", "payment_id"]
    return (
        with_running_aggregates(
            payments,
            match_keys,
            order_cols,
            before={"previous": max_aggregate(F.struct(*order_cols))},
        )
        .where(elapsed("previous.initiated_at", "initiated_at", "hour") <= within_hours)
        .select(
            "payment_id",
            F.col("previous.payment_id").alias("previous_payment_id"),
            *match_keys,
            elapsed_whole_units(
                "previous.initiated_at", "initiated_at", "second"
            ).alias("seconds_apart"),
        )
    )


def card_transaction_families(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up captures, refunds and voids to their root card transaction and flag over-refunds.

    Amounts include only approved transactions that have not been reversed by an approved void.
    Transactions with neither parent nor children, and those whose parent chain has a cycle, are excluded.
    """
    transactions = materialize(
        facts.card_transactions(
            Warehouse(spark, source),
            "org_id",
            "transaction_type",
            "is_approved",
            F.col("parent_transaction_id").alias("parent"),
            F.abs("amount_usd").alias("amount"),
        ).withColumnRenamed("card_transaction_id", "node")
    )
    child_candidates = transactions.where("parent IS NOT NULL")
    is_approved_void = F.col("is_approved") & (F.col("transaction_type") == "void")
    parent_refs = child_candidates.groupBy(F.col("parent").alias("node")).agg(
        F.bool_or(is_approved_void).alias("is_voided")
    )
    # This is the only join over all transactions. The others process only parent and child rows.
    parents = materialize(transactions.join(parent_refs, "node"))
    children = child_candidates.join(
        parents.selectExpr("node AS parent"), "parent", "left_semi"
    )

    lineage = find_roots(children.select("node", "parent")).where("root IS NOT NULL")
    descendants = child_candidates.join(lineage, "node").join(
        parents.select("node", "is_voided"), "node", "left"
    )
    roots = parents.join(
        lineage.selectExpr("root AS node").distinct(), "node"
    ).selectExpr("*", "node AS root", "0L AS depth")

    transaction_type = F.col("transaction_type")
    is_root = F.col("depth") == 0
    effective_amount = F.when(
        F.col("is_approved") & ~is_true("is_voided"), F.col("amount")
    )
    return (
        union_all([roots, descendants])
        .groupBy(F.col("root").alias("root_transaction_id"))
        .agg(
            F.max(F.when(is_root, F.col("org_id"))).alias("org_id"),
            F.max(F.when(is_root, transaction_type)).alias("root_type"),
            F.count("*").alias("member_count"),
            F.max("depth").alias("max_depth"),
            sum_or_zero(
                F.when(transaction_type.isin("sale", "capture"), effective_amount)
            ).alias("charged_usd"),
            sum_or_zero(F.when(transaction_type == "refund", effective_amount)).alias(
                "refunded_usd"
            ),
        )
        .withColumn(
            "is_over_refunded",
            difference("refunded_usd", "charged_usd") > AMOUNT_TOLERANCE_USD,
        )
    )


def linked_org_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orgs that are linked, directly or transitively, by the users who filled in their KYC checks."""
    warehouse = Warehouse(spark, source)
    is_flagged = F.col("account_status").isin(*FLAGGED_ACCOUNT_STATUSES)
    orgs = warehouse["stg_organizations"].select(
        "org_id", is_flagged.alias("is_flagged")
    )
    check_users = (
        warehouse["stg_kyc_check_steps"]
        .select("check_id", "user_id")
        .dropna()
        .distinct()
    )
    user_orgs = materialize(
        join_lookup(
            check_users,
            facts.get_kyc_checks(warehouse).join(orgs, "org_id", "left_semi"),
            ["check_id"],
        )
        .select("user_id", "org_id")
        .distinct()
    )
    # Linking a user's orgs to their minimum `org_id` yields the same connected components as linking all pairs.
    edges = with_group_aggregates(
        user_orgs, ["user_id"], ["org_id"], hub=F.min("org_id")
    )
    components = connected_components(edges.select("org_id", "hub"))

    members = materialize(
        orgs.join(components.toDF("org_id", "component"), "org_id", "left").select(
            "org_id", F.coalesce("component", "org_id").alias("group_id"), "is_flagged"
        )
    )
    totals = {"group_size": F.count("*"), "flagged_orgs": F.count_if("is_flagged")}
    return with_group_aggregates(members, ["group_id"], ["org_id"], **totals).drop(
        "is_flagged"
    )
