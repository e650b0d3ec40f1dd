"""Deduplicated bills, invoices and payment applications."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.billing.rates import DailyRates
from tillmark.functions.amounts import difference, exact_sum
from tillmark.functions.conditions import is_in_null_safe
from tillmark.operators.frames import union_all
from tillmark.operators.picks import deduplicate
from tillmark.sources.reader import Sources

PAYABLE, RECEIVABLE = "payable", "receivable"

# Bills are an org's accounts payable; invoices are its accounts receivable.
_SIDES = {"bills": PAYABLE, "invoices": RECEIVABLE}

# Open documents still await payment; unbooked documents were never posted to the ledger.
OPEN_BILL_STATUSES = (
    "received",
    "pending_approval",
    "pending",
    "approved",
    "scheduled",
    "disputed",
)
OPEN_INVOICE_STATUSES = ("sent", "viewed", "overdue", "partially_paid")
UNBOOKED_STATUSES = ("draft", "voided", "canceled", "rejected")

BALANCE_TOLERANCE = 0.005


def billing_documents(sources: Sources) -> DataFrame:
    """Return one row per bill or invoice, keyed by `document_id`.

    Includes `org_id`, `side`, `status`, `currency_code`, `amount`, `issued_on` and `due_on`.
    """
    records = union_all(
        sources.read(name).withColumn("side", F.lit(side))
        for name, side in _SIDES.items()
    )
    joined_df = deduplicate(records, "id").join(
        sources.read_table("billing_documents"), "id"
    )
    return joined_df.withColumnsRenamed(
        {"id": "document_id", "organization_id": "org_id"}
    )


def read_payment_applications(sources: Sources, *columns: str, where: str) -> DataFrame:
    """Return the `document_id`, `applied` amount and `columns` of deduplicated applications matching `where`."""
    applications = sources.read_table("billing_payments").where(where)
    return deduplicate(
        applications.selectExpr("id", "document_id", "amount AS applied", *columns),
        "id",
    ).drop("id")


def get_open_documents(sources: Sources, as_of_date: date) -> DataFrame:
    """Return documents awaiting payment, with their outstanding `balance` at the start of `as_of_date`."""
    payments_by_document = read_payment_applications(
        sources, where=f"paid_on < DATE '{as_of_date}'"
    ).groupBy("document_id")
    status = F.col("status")
    is_open = F.when(
        F.col("side") == PAYABLE, status.isin(*OPEN_BILL_STATUSES)
    ).otherwise(status.isin(*OPEN_INVOICE_STATUSES))
    return (
        billing_documents(sources)
        .where(is_open & (F.col("issued_on") < as_of_date))
        .join(
            payments_by_document.agg(exact_sum("applied").alias("paid")),
            "document_id",
            "left",
        )
        .withColumn("balance", difference("amount", F.zeroifnull("paid")))
        .where(F.col("balance") > BALANCE_TOLERANCE)
    )


def get_booked_documents(
    sources: Sources, rates: DailyRates, as_of_date: date
) -> DataFrame:
    """Return booked documents issued before `as_of_date`, with their issue-date exchange `rate`.

    Documents missing an org, amount or rate are excluded.
    """
    booked_df = billing_documents(sources).where(
        ~is_in_null_safe("status", UNBOOKED_STATUSES)
        & (F.col("issued_on") < as_of_date)
    )
    return rates.added_to(booked_df, F.col("issued_on")).dropna(
        subset=["org_id", "amount", "rate"]
    )
