"""Accounts payable and receivable balances per org: aging and month-end close."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.billing.documents import (
    read_payment_applications,
    get_booked_documents,
    get_open_documents,
)
from tillmark.billing.rates import DailyRates
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import (
    exact_sum,
    exact_sum_over,
    sum_or_zero,
    without_dust,
)
from tillmark.functions.dates import to_naive_utc, month_starts, period_start
from tillmark.operators.frames import union_all
from tillmark.operators.joins import join_lookup
from tillmark.sources.reader import Source, open_sources
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.workspace import resolve_target

# Maximum days overdue (inclusive) for each aging bucket.
AGE_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}

_ACCOUNT_KEYS = ["org_id", "side"]
_SUBACCOUNT_KEYS = [*_ACCOUNT_KEYS, "currency_code"]


def receivables_aging(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate each org's open bills and invoices by aging bucket, net of partial payments, at `as_of` rates.

    Only documents issued and payments made before that date are included. Documents with no exchange rate
    are excluded from `balance_usd` and counted in `unconverted_count`.
    """
    sources = open_sources(spark, source)
    as_of_date = to_naive_utc(as_of).date()
    balances_by_currency = (
        get_open_documents(sources, as_of_date)
        .groupBy(
            *_SUBACCOUNT_KEYS,
            _age_bucket(F.date_diff(F.lit(as_of_date), "due_on")).alias("bucket"),
        )
        .agg(F.count("*").alias("documents"), exact_sum("balance").alias("balance"))
    )
    balances_with_rates = DailyRates(sources.read_table("fx_rates")).added_to(
        balances_by_currency, F.lit(as_of_date)
    )
    return balances_with_rates.groupBy(*_ACCOUNT_KEYS, "bucket").agg(
        F.sum("documents").alias("document_count"),
        sum_or_zero(F.expr("balance * rate")).alias("balance_usd"),
        F.sum(F.expr("if(rate IS NULL, documents, 0)")).alias("unconverted_count"),
    )


def billing_month_end_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite `monthly_balances` with a monthly roll-forward of each org's payables and receivables in USD.

    Documents are converted at the issue-date rate, and payments at the rate on the later of the payment and
    issue dates. Closing balances use the month-end rate, and `revaluation_usd` is the effect of rate changes.
    Documents missing an org, amount or issue-date rate are excluded. Each run restates all months, so
    late-arriving payments are posted to the correct month.
    """
    sources = open_sources(spark, source)
    as_of_date = to_naive_utc(as_of).date()
    rates = DailyRates(sources.read_table("fx_rates"))
    documents = get_booked_documents(sources, rates, as_of_date)
    payments = join_lookup(
        read_payment_applications(
            sources, "paid_on", where=f"paid_on < DATE '{as_of_date}'"
        ),
        documents,
        ["document_id"],
    )
    movements = union_all(
        [
            documents.selectExpr(
                *_SUBACCOUNT_KEYS, "issued_on AS day", "amount AS issued"
            ),
            payments.selectExpr(
                *_SUBACCOUNT_KEYS,
                "greatest(paid_on, issued_on) AS day",
                "applied AS paid",
            ),
        ]
    )
    monthly_balances = _monthly_balances_by_currency(
        rates.added_to(movements, F.col("day")), F.lit(as_of_date - timedelta(days=1))
    )
    account_window = Window.partitionBy(_ACCOUNT_KEYS).orderBy("close_month")
    roll_forward_df = (
        rates.added_to(monthly_balances, F.last_day("close_month"))
        .withColumn("closing_usd", F.expr("balance * rate"))
        .groupBy(*_ACCOUNT_KEYS, "close_month")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("issued_usd", "paid_usd", "closing_usd")
            ]
        )
        .withColumn("opening_usd", F.lag("closing_usd", 1, 0.0).over(account_window))
        .withColumn(
            "revaluation_usd",
            F.expr("closing_usd - opening_usd - issued_usd + paid_usd"),
        )
    )
    amount_columns = (
        "opening_usd",
        "issued_usd",
        "paid_usd",
        "revaluation_usd",
        "closing_usd",
    )
    path = f"{resolve_target(spark, target)}/monthly_balances"
    table = StoredTable(spark, path, TableLayout("close_month", ("side",), "org_id"))
    table.replace(
        roll_forward_df.select(
            *_ACCOUNT_KEYS,
            "close_month",
            *[without_dust(name).alias(name) for name in amount_columns],
        )
    )
    return table.read()


def _age_bucket(days_overdue: Column) -> Column:
    bucket = F.when(days_overdue.isNull(), "undated")
    for name, max_days in AGE_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return bucket.otherwise(f"over_{max(AGE_BUCKETS.values())}")


def _monthly_balances_by_currency(movements: DataFrame, end_date: Column) -> DataFrame:
    """Return monthly USD movements and the running `balance` in the original currency, per account and currency.

    Covers every month from the first movement to `end_date`, forward-filling the balance over inactive months.
    """
    subaccount_window = Window.partitionBy(_SUBACCOUNT_KEYS).orderBy("active_month")
    fill_until = F.coalesce(
        F.date_sub(F.lead("active_month").over(subaccount_window), 1), end_date
    )
    is_active = F.col("close_month") == F.col("active_month")
    return (
        movements.groupBy(
            *_SUBACCOUNT_KEYS, period_start("day", "month").alias("active_month")
        )
        .agg(
            exact_sum(F.expr("issued * rate")).alias("issued_usd"),
            exact_sum(F.expr("paid * rate")).alias("paid_usd"),
            sum_or_zero(F.expr("coalesce(issued, -paid)")).alias("change"),
        )
        .withColumns(
            {
                "balance": exact_sum_over("change", subaccount_window),
                "quiet_until": fill_until,
            }
        )
        .withColumn(
            "close_month", F.explode(month_starts("active_month", "quiet_until"))
        )
        .withColumns(
            {
                name: F.when(is_active, F.col(name))
                for name in ("issued_usd", "paid_usd")
            }
        )
    )
