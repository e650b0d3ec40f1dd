"""Reconcile payments against the amounts applied to bills and invoices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.billing.documents import (
    BALANCE_TOLERANCE,
    PAYABLE,
    read_payment_applications,
    billing_documents,
)
from tillmark.functions.amounts import difference, sum_or_zero
from tillmark.functions.conditions import is_true
from tillmark.operators.joins import join_lookup
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse

# Columns that must match between a payment and every document it is applied to.
_MATCH_COLUMNS = ("org_id", "currency_code", "direction")


def payment_application_reconciliation(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Report the first discrepancy, if any, for each payment that is completed or applied to a document.

    The `finding` is `unknown_payment`, `unapplied`, `not_completed`, `unknown_document`, `wrong_document`
    (org, currency or direction mismatch), `over_applied`, `under_applied`, or otherwise `matched`.
    """
    warehouse = Warehouse(spark, source)
    direction = F.when(F.col("side") == PAYABLE, "outbound").otherwise("inbound")
    documents = billing_documents(warehouse.sources).withColumn("direction", direction)
    applications = read_payment_applications(
        warehouse.sources, "payment_id", where="payment_id IS NOT NULL"
    )
    application_totals = (
        join_lookup(
            applications,
            documents.select("document_id", *_MATCH_COLUMNS),
            ["document_id"],
            "left",
        )
        .groupBy("payment_id")
        .agg(
            F.count("*").alias("application_count"),
            F.round(sum_or_zero("applied"), 2).alias("applied_amount"),
            F.bool_or(F.col("direction").isNull()).alias("lacks_document"),
            *[_common_value(name).alias(f"booked_{name}") for name in _MATCH_COLUMNS],
        )
    )
    payments = facts.current_payments(
        warehouse, *_MATCH_COLUMNS, "amount", "is_completed"
    ).withColumn("known", F.lit(True))

    matches_documents = F.expr(
        " AND ".join(f"{name} = booked_{name}" for name in _MATCH_COLUMNS)
    )
    excess = difference("applied_amount", F.zeroifnull("amount"))
    finding = (
        F.when(F.col("known").isNull(), "unknown_payment")
        .when(F.col("applied_amount") == 0, "unapplied")
        .when(~is_true("is_completed"), "not_completed")
        .when(F.col("lacks_document"), "unknown_document")
        .when(~is_true(matches_documents), "wrong_document")
        .when(excess > BALANCE_TOLERANCE, "over_applied")
        .when(excess < -BALANCE_TOLERANCE, "under_applied")
        .otherwise("matched")
    )
    application_columns = ["application_count", "applied_amount"]
    return (
        payments.join(application_totals, "payment_id", "full")
        .where("is_completed OR application_count > 0")
        .fillna(0, application_columns)
        .select(
            "payment_id",
            "org_id",
            "currency_code",
            "amount",
            *application_columns,
            finding.alias("finding"),
        )
    )


def _common_value(column: str) -> Column:
    """Return the value shared by all rows in a group, or null if the values differ or any is null."""
    return F.when(
        (F.count(column) == F.count("*")) & (F.min(column) == F.max(column)),
        F.min(column),
    )
