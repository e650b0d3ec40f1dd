"""Payment margins and completion times by delivery rail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.functions.amounts import sum_or_zero
from tillmark.functions.dates import elapsed, period_start, elapsed_whole_units
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse

REVERSED_STATUSES = ("returned", "refunded")

_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def payments_weekly_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Count weekly payments and failures by direction and rail, with volume, profit and duration of completed ones."""
    group_keys = ("initiated_week", "direction", "delivery_method_id")
    payments = facts.current_payments(
        Warehouse(spark, source),
        *group_keys,
        "org_id",
        "is_completed",
        "is_failed",
        "amount_usd",
        "hours_to_complete",
        facts.gross_profit().alias("profit"),
    )
    is_completed = F.col("is_completed")
    return payments.groupBy(*group_keys).agg(
        F.count("*").alias("payment_count"),
        F.count_if(is_completed).alias("completed_count"),
        F.count_if("is_failed").alias("failed_count"),
        (F.count_if("is_failed") / F.count("*")).alias("failure_rate"),
        F.count_distinct(F.when(is_completed, F.col("org_id"))).alias("paying_orgs"),
        sum_or_zero(F.when(is_completed, F.col("amount_usd"))).alias("volume_usd"),
        sum_or_zero(F.when(is_completed, F.col("profit"))).alias("gross_profit_usd"),
        F.avg(F.when(is_completed, F.col("hours_to_complete"))).alias(
            "avg_hours_to_complete"
        ),
    )


def payment_reversals(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed payments that were later returned or refunded, by rail and quarter.

    This requires the version history. Days to reversal run from the load time of the first completed
    version to that of the latest version, which is how long the payment appeared final.
    """
    versions = Warehouse(spark, source)["stg_payments"].withColumns(
        {
            "initiated_quarter": period_start("initiated_at", "quarter"),
            "is_reversed": F.col("status").isin(*REVERSED_STATUSES),
        }
    )
    latest_version_cols = (
        "delivery_method_id",
        "initiated_quarter",
        "is_reversed",
        "amount_usd",
    )
    first_completed_loaded_at = F.min(F.when(F.col("is_completed"), F.col("loaded_at")))
    is_reversed = F.col("is_reversed")
    return (
        versions.groupBy("payment_id")
        .agg(
            *[F.max_by(name, "loaded_at").alias(name) for name in latest_version_cols],
            elapsed_whole_units(
                first_completed_loaded_at, F.max("loaded_at"), "day"
            ).alias("days"),
        )
        .where("days IS NOT NULL")
        .groupBy("delivery_method_id", "initiated_quarter")
        .agg(
            F.count("*").alias("completed_count"),
            F.count_if(is_reversed).alias("reversed_count"),
            (F.count_if(is_reversed) / F.count("*")).alias("reversal_rate"),
            sum_or_zero(F.when(is_reversed, F.col("amount_usd"))).alias("reversed_usd"),
            F.avg(F.when(is_reversed, F.col("days"))).alias("avg_days_to_reversal"),
        )
    )


def approx_payment_time_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 hours to completion by rail and quarter, with relative rank error 1/`accuracy`."""
    payments = facts.current_payments(
        Warehouse(spark, source),
        "delivery_method_id",
        "is_completed",
        "initiated_at",
        "completed_at",
    )
    percentiles = F.percentile_approx("hours", list(_PERCENTILES.values()), accuracy)
    return (
        payments.where("is_completed AND completed_at >= initiated_at")
        .withColumn("hours", elapsed("initiated_at", "completed_at", "hour"))
        .groupBy(
            "delivery_method_id",
            period_start("initiated_at", "quarter").alias("initiated_quarter"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
            F.max("hours").alias("max_hours"),
        )
    )
