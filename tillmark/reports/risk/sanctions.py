"""Sanctions screening reports: false positives, payment delays, audit samples and exposure to confirmed matches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import exact_sum, sum_or_zero
from tillmark.operators.graph import find_nearest_origins
from tillmark.operators.joins import join_lookup
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse


def sanctions_false_positive_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return false positives and delays per list version and target type, with the rate across all other versions."""
    screenings = facts.get_screenings(
        Warehouse(spark, source, settings=settings),
        "screening_list_version",
        "target_type",
        "is_problematic_list_version",
        "is_false_positive",
        "is_true_positive",
        "caused_delay",
        "delay_seconds",
    )
    delay_seconds = F.when(F.col("caused_delay"), F.col("delay_seconds").cast("double"))
    version_stats = screenings.groupBy(
        "screening_list_version", "target_type", "is_problematic_list_version"
    ).agg(
        F.count("*").alias("screening_count"),
        F.count_if("is_false_positive").alias("false_positive_count"),
        F.count_if("is_true_positive").alias("true_positive_count"),
        F.count_if("caused_delay").alias("delayed_count"),
        (F.zeroifnull(F.sum(delay_seconds)) / 3600).alias("delay_hours"),
    )
    screening_count = F.col("screening_count")
    false_positive_count = F.col("false_positive_count")
    target_window = Window.partitionBy("target_type")
    other_version_counts = [
        F.sum(col).over(target_window) - col
        for col in (false_positive_count, screening_count)
    ]
    return version_stats.select(
        "screening_list_version",
        "target_type",
        screening_count,
        false_positive_count,
        "true_positive_count",
        (false_positive_count / screening_count).alias("false_positive_rate"),
        F.try_divide(*other_version_counts).alias("other_versions_rate"),
        "delayed_count",
        "delay_hours",
        "is_problematic_list_version",
    )


def sanctions_payment_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payment counts, volume and completion times by month and screening result."""
    warehouse = Warehouse(spark, source)
    group_keys = ("initiated_month", "was_sanctions_screened", "sanctions_screening_id")
    completion_hours = F.when(F.col("is_completed"), F.col("hours_to_complete"))
    # Most payments have no screening, so pre-aggregating reduces them to one row per month before the join.
    payment_stats = (
        facts.current_payments(
            warehouse, *group_keys, "is_completed", "hours_to_complete", "amount_usd"
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("payments"),
            exact_sum("amount_usd").alias("volume"),
            F.count_if("is_completed").alias("completed"),
            F.sum(completion_hours).alias("hours"),
            F.count(completion_hours).alias("timed"),
            F.count_if(completion_hours > 72).alias("slow"),
        )
    )
    screening_result = (
        F.when(~F.col("was_sanctions_screened"), "not_screened")
        .when(F.col("screening_id").isNull(), "unmatched")
        .otherwise(F.col("outcome"))
    )
    screenings = facts.get_screenings(warehouse, "outcome")
    return (
        payment_stats.join(
            screenings, F.col("sanctions_screening_id") == F.col("screening_id"), "left"
        )
        .groupBy("initiated_month", screening_result.alias("screening_result"))
        .agg(
            F.sum("payments").alias("payment_count"),
            sum_or_zero("volume").alias("volume_usd"),
            F.sum("completed").alias("completed_count"),
            F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_hours_to_complete"),
            F.sum("slow").alias("over_72h_count"),
        )
    )


def screening_audit_sample(
    spark: SparkSession, source: Source, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Return a random sample of screenings, stratified by list version and outcome, with sampling weights.

    The sample depends only on the ids and the seed, so an auditor can reproduce it.
    """
    stratum_keys = ["screening_list_version", "outcome"]
    screenings = facts.get_screenings(Warehouse(spark, source), "org_id", *stratum_keys)
    stratum_sizes = screenings.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    # Filtering directly on the row number lets each task keep only its top N rows per stratum before the shuffle.
    hash_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "screening_id"), "screening_id"
    )
    sampled = screenings.withColumn("draw", F.row_number().over(hash_window)).where(
        F.col("draw") <= per_stratum
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return join_lookup(sampled.drop("draw"), stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )


def sanctions_exposure_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of shared-payee hops from each org to the nearest org with a confirmed match."""
    warehouse = Warehouse(spark, source)
    origins = warehouse["stg_sanctions_screenings"].where(
        "is_true_positive AND org_id IS NOT NULL"
    )
    edges = facts.current_payments(
        warehouse, "org_id", "counterparty_id", "is_outbound", "is_completed"
    ).where(
        "is_outbound AND is_completed AND org_id IS NOT NULL AND counterparty_id IS NOT NULL"
    )
    nearest_origins = find_nearest_origins(
        edges.select("org_id", "counterparty_id"), origins.select("org_id")
    )
    return nearest_origins.toDF("org_id", "hops", "nearest_origin_id")
