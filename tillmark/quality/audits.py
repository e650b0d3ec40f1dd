"""Audits that profile the sources and report data the models would otherwise drop silently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.aggregates import most_frequent
from tillmark.functions.amounts import exact_sum, sum_or_zero
from tillmark.functions.dates import elapsed, period_start
from tillmark.marts.dimensions import org_dimension_keys
from tillmark.operators.frames import create_local_df, union_all
from tillmark.sources.conform import parse_column
from tillmark.sources.reader import Source, open_sources
from tillmark.sources.schemas import SOURCE_COLUMNS, ColumnTypes, text_columns
from tillmark.warehouse import Warehouse

# The hour of the day, in UTC, at which the daily build starts.
BUILD_HOUR = 6


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the `id` of the `target` source."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("card_transactions", "organization_id", "organizations"),
    ForeignKey("card_transactions", "processor_id", "processors"),
    ForeignKey("card_transactions", "mcc_id", "mcc_codes"),
    ForeignKey("chargebacks", "organization_id", "organizations"),
    ForeignKey("chargebacks", "card_transaction_id", "card_transactions"),
    ForeignKey("payments", "organization_id", "organizations"),
    ForeignKey("subscriptions", "organization_id", "organizations"),
    ForeignKey("customer_health_scores", "organization_id", "organizations"),
    ForeignKey("support_tickets", "organization_id", "organizations"),
    ForeignKey("kyc_kyb_check_steps", "kyc_kyb_check_id", "kyc_kyb_checks"),
    ForeignKey("organizations", "current_plan_id", "plans"),
    ForeignKey("organizations", "partner_id", "partnerships"),
    ForeignKey("organizations", "industry_id", "industries"),
)

_COUNT_COLUMNS = ("null_count", "blank_count", "readable_count", "unreadable_count")


def source_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each source against its declared schema and count its rows and IDs. Empty sources report 0."""
    sources = open_sources(spark, source)
    sources.open_together(SOURCE_COLUMNS)
    source_ids_df = union_all(
        sources.read(name).select(F.lit(index).alias("source"), "id")
        for index, name in enumerate(SOURCE_COLUMNS)
    )
    counts_df = source_ids_df.groupBy("source").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    metadata_df = create_local_df(
        spark, enumerate(SOURCE_COLUMNS), "source int, source_name string"
    )
    return (
        metadata_df.join(counts_df, "source", "left")
        .fillna(0, ["row_count", "distinct_ids"])
        .drop("source")
    )


def unreadable_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, blank, parseable and unparseable values in each column stored as text.

    `top_unreadable` is the most frequent unparseable value, which usually identifies the upstream system.
    """
    sources = open_sources(spark, source)
    text_sources = [
        name for name, columns in SOURCE_COLUMNS.items() if text_columns(columns)
    ]
    sources.open_together(text_sources)
    columns_by_table = {
        sources.table_of(name): text_columns(SOURCE_COLUMNS[name])
        for name in text_sources
    }
    audited_columns = [
        (table, column)
        for table, columns in columns_by_table.items()
        for column in columns
    ]

    parse_results_df = union_all(
        _classify_parse_results(
            sources.read_table(table),
            columns,
            [audited_columns.index((table, column)) for column in columns],
        )
        for table, columns in columns_by_table.items()
    )
    agg_exprs = [
        F.sum(F.when(F.col("reading") == code, F.col("count"))).alias(name)
        for code, name in enumerate(_COUNT_COLUMNS)
    ]
    counts_df = (
        parse_results_df.groupBy("column", "reading", "unreadable_text")
        .count()
        .groupBy("column")
        .agg(
            *agg_exprs,
            most_frequent("unreadable_text", "count").alias("top_unreadable"),
        )
    )
    metadata_df = create_local_df(
        spark,
        [
            (
                column_id,
                table,
                column,
                columns_by_table[table][column]
                .type.simpleString()
                .removesuffix("_ntz"),
            )
            for column_id, (table, column) in enumerate(audited_columns)
        ],
        "column int, table_name string, column_name string, target_type string",
    )
    return (
        metadata_df.join(counts_df, "column", "left")
        .fillna(0, list(_COUNT_COLUMNS))
        .drop("column")
    )


def _classify_parse_results(
    df: DataFrame, columns: ColumnTypes, column_ids: list[int]
) -> DataFrame:
    """Classify each value by parse status in a single scan, keeping the raw text only for unparseable values."""
    stack_args = []
    for column_id, (name, column_type) in zip(column_ids, columns.items(), strict=True):
        stack_args += [
            F.lit(column_id),
            F.col(name).cast("string"),
            parse_column(df, name, column_type.type).isNotNull(),
        ]
    null_code, blank_code, parseable_code, unparseable_code = range(len(_COUNT_COLUMNS))
    raw = F.col("raw")
    parse_status = (
        F.when(F.col("is_readable"), parseable_code)
        .when(raw.isNull(), null_code)
        .when(F.trim(raw) == "", blank_code)
    )
    return df.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("column", "raw", "is_readable")
    ).select(
        "column",
        parse_status.otherwise(unparseable_code).alias("reading"),
        F.when(parse_status.isNull(), raw).alias("unreadable_text"),
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit referential integrity by counting null and orphaned references for each foreign key."""
    sources = open_sources(spark, source)
    parent_tables = list(dict.fromkeys(fk.target for fk in FOREIGN_KEYS))
    sources.open_together([*parent_tables, *[fk.table for fk in FOREIGN_KEYS]])
    stack_rows_by_table: dict[str, list[str]] = {}
    for index, fk in enumerate(FOREIGN_KEYS):
        stack_rows_by_table.setdefault(fk.table, []).append(
            f"{index}, {parent_tables.index(fk.target)}, {fk.column}"
        )
    references_df = union_all(
        sources.read(table).selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (link, target, id)"
        )
        for table, stack_rows in stack_rows_by_table.items()
    )
    parent_keys_df = union_all(
        sources.read(table).selectExpr(f"{index} AS target", "id")
        for index, table in enumerate(parent_tables)
    )

    row_count = F.col("count")
    is_orphan = F.col("id").isNotNull() & F.col("is_known").isNull()
    agg_exprs = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(F.when(F.col("id").isNull(), row_count)),
        "orphan_count": F.sum(F.when(is_orphan, row_count)),
        "orphan_values": F.count_if(is_orphan),
    }
    # Reduce both sides to distinct keys before the join to avoid skew from hot keys and fan-out from duplicates.
    counts_df = (
        references_df.groupBy("link", "target", "id")
        .count()
        .join(
            parent_keys_df.distinct().withColumn("is_known", F.lit(True)),
            ["target", "id"],
            "left",
        )
        .groupBy("link")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    metadata_df = create_local_df(
        spark,
        [(index, fk.table, fk.column) for index, fk in enumerate(FOREIGN_KEYS)],
        "link int, table_name string, column_name string",
    )
    return (
        metadata_df.join(counts_df, "link", "left")
        .fillna(0, list(agg_exprs))
        .drop("link")
    )


def card_feed_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Report card transaction ingestion lag by month, and the volume loaded after each month's closing build."""
    transactions_df = facts.card_transactions(
        Warehouse(spark, source), "created_at", "loaded_at", "amount_usd"
    )
    closing_build_time = F.timestamp_add(
        "HOUR", F.lit(BUILD_HOUR), F.add_months("txn_month", 1).cast("timestamp_ntz")
    )
    lag_hours = F.col("lag_hours")
    is_after_close = F.col("after_close")
    return (
        transactions_df.where(F.col("created_at").isNotNull())
        .withColumn("txn_month", period_start("created_at", "month"))
        .withColumn("lag_hours", elapsed("created_at", "loaded_at", "hour"))
        .withColumn("after_close", F.col("loaded_at") >= closing_build_time)
        .groupBy("txn_month")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(lag_hours > 24).alias("late_1d_count"),
            F.count_if(lag_hours > 7 * 24).alias("late_7d_count"),
            F.max(lag_hours).alias("max_lag_hours"),
            F.count_if(is_after_close).alias("after_close_count"),
            sum_or_zero(F.when(is_after_close, F.col("amount_usd"))).alias(
                "after_close_usd"
            ),
        )
    )


def chargeback_mart_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile chargebacks by month, classifying each as `counted` in the mart or by its exclusion reason."""
    warehouse = Warehouse(spark, source)
    orgs_df = org_dimension_keys(warehouse["organizations"]).selectExpr(
        "org_id", "industry_id", "true AS org_known"
    )
    industries_df = warehouse["industries"].selectExpr(
        "id AS industry_id", "true AS industry_known"
    )
    sales_months_df = (
        warehouse["stg_card_transactions"]
        .where("is_sale AND is_approved")
        .select("org_id", "txn_month")
        .distinct()
        .join(orgs_df, "org_id")
        .selectExpr("industry_id", "txn_month AS received_month", "true AS has_sales")
        .distinct()
    )
    reconciliation_status = (
        F.when(F.col("org_known").isNull(), "unknown_org")
        .when(F.col("industry_known").isNull(), "unknown_industry")
        .when(F.col("received_month").isNull(), "no_date")
        .when(F.col("has_sales").isNull(), "no_sales")
        .otherwise("counted")
    )
    return (
        warehouse["stg_chargebacks"]
        .groupBy("org_id", "received_month")
        .agg(
            F.count("*").alias("disputes"),
            exact_sum("dispute_amount").alias("disputed"),
        )
        .join(orgs_df, "org_id", "left")
        .join(industries_df, "industry_id", "left")
        .join(sales_months_df, ["industry_id", "received_month"], "left")
        .groupBy("received_month", reconciliation_status.alias("fate"))
        .agg(
            F.sum("disputes").alias("chargeback_count"),
            sum_or_zero("disputed").alias("disputed_amount"),
        )
    )
