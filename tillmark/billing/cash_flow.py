"""Cash flow forecast and historical settlement curves."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.billing.documents import (
    BALANCE_TOLERANCE,
    PAYABLE,
    RECEIVABLE,
    read_payment_applications,
    get_booked_documents,
    get_open_documents,
)
from tillmark.billing.rates import DailyRates
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import (
    difference,
    exact_sum,
    exact_sum_over,
    sum_or_zero,
)
from tillmark.functions.dates import to_naive_utc, period_start
from tillmark.operators.frames import union_all
from tillmark.operators.joins import join_lookup
from tillmark.sources.reader import Source, open_sources

CURVE_DAYS = (15, 30, 45, 60, 90, 180)


def cash_flow_outlook(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    weeks: int = 13,
) -> DataFrame:
    """Forecast each org's weekly cash inflows and outflows at `as_of` exchange rates.

    Weeks are counted from that date, and the first includes all overdue amounts. Only weeks with an open
    document due get a row; documents without a due date are excluded. A negative `running_net_usd` means
    cumulative payables exceed cumulative receivables. Documents with no exchange rate are excluded from
    the amounts and counted in `unconverted_count`.
    """
    sources = open_sources(spark, source)
    as_of_date = to_naive_utc(as_of).date()
    days_until_due = F.date_diff("due_on", F.lit(as_of_date))
    week_start = F.date_add(
        F.lit(as_of_date), (F.greatest(days_until_due, F.lit(0)) / 7).cast("int") * 7
    )
    balances_due = (
        get_open_documents(sources, as_of_date)
        .where(days_until_due < 7 * weeks)
        .groupBy("org_id", week_start.alias("week_start"), "side", "currency_code")
        .agg(F.count("*").alias("documents"), exact_sum("balance").alias("balance"))
    )

    def sum_due_usd(side: str) -> Column:
        return sum_or_zero(F.when(F.col("side") == side, F.expr("balance * rate")))

    cumulative_window = Window.partitionBy("org_id").orderBy("week_start")
    return (
        DailyRates(sources.read_table("fx_rates"))
        .added_to(balances_due, F.lit(as_of_date))
        .groupBy("org_id", "week_start")
        .agg(
            sum_due_usd(RECEIVABLE).alias("incoming_usd"),
            sum_due_usd(PAYABLE).alias("outgoing_usd"),
            F.sum(F.expr("if(rate IS NULL, documents, 0)")).alias("unconverted_count"),
        )
        .withColumn(
            "running_net_usd",
            exact_sum_over(
                difference("incoming_usd", "outgoing_usd"), cumulative_window
            ),
        )
    )


def settlement_curves(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of each monthly cohort of bills and invoices paid within 15 to 180 days of issue.

    A horizon is reported only once it has elapsed for the whole issue month, so recent cohorts are not
    understated. Amounts use the issue-date rate, and payments are capped at the document amount. Credit
    notes are excluded, as are documents excluded from the month-end close.
    """
    sources = open_sources(spark, source)
    as_of_date = to_naive_utc(as_of).date()
    document_columns = ["document_id", "side", "issued_on", "amount", "rate"]
    rates = DailyRates(sources.read_table("fx_rates"))
    documents = (
        get_booked_documents(sources, rates, as_of_date)
        .where("amount > 0")
        .select(*document_columns)
    )
    payments = join_lookup(
        read_payment_applications(sources, "paid_on", where="paid_on IS NOT NULL"),
        documents,
        ["document_id"],
    )

    def sum_paid_within(days: int) -> Column:
        paid = sum_or_zero(
            F.when(F.date_diff("paid_on", "issued_on") <= days, F.col("applied"))
        )
        return F.struct(
            F.lit(days).cast("long").alias("days_after"), paid.alias("paid")
        )

    return (
        union_all([documents, payments])
        .groupBy(*document_columns)
        .agg(F.array(*map(sum_paid_within, CURVE_DAYS)).alias("curve"))
        .select(*document_columns, F.inline("curve"))
        .where(
            F.date_diff(F.lit(as_of_date), F.last_day("issued_on"))
            > F.col("days_after")
        )
        .groupBy(
            "side",
            period_start("issued_on", "month").alias("issue_month"),
            "days_after",
        )
        .agg(
            F.count("*").alias("document_count"),
            F.count_if(difference("amount", "paid") <= BALANCE_TOLERANCE).alias(
                "settled_count"
            ),
            exact_sum(F.expr("amount * rate")).alias("issued_usd"),
            exact_sum(F.expr("least(greatest(paid, 0), amount) * rate")).alias(
                "paid_usd"
            ),
        )
        .withColumn("paid_share", F.try_divide("paid_usd", "issued_usd"))
    )
