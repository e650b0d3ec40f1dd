"""Card volume by processor, season and plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.catalog import CARD_INTERCHANGE
from tillmark.config import DEFAULT_SETTINGS, Settings
from tillmark.functions.amounts import (
    exact_sum,
    exact_sum_over,
    safe_divide,
    sum_or_zero,
)
from tillmark.functions.dates import month_number, period_start
from tillmark.marts.dimensions import (
    industry_attributes,
    org_dimension_keys,
    plan_attributes,
)
from tillmark.marts.tables import read_mart
from tillmark.operators.intervals import build_precedence_timeline, point_in_time_join
from tillmark.operators.series import (
    min_subquery,
    fill_gaps,
    latest,
    trailing_days_window,
)
from tillmark.sources.reader import Source
from tillmark.storage.workspace import checkpoint
from tillmark.warehouse import Warehouse

BASIS_POINTS = 10_000
HOLIDAY_SEASON_DAYS = 61

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def interchange_pooled_subtotals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute volume-weighted interchange rates and the focus processor's share, with all subtotals.

    The named metrics average mart rows, which weights small and large groups equally; this report sums
    the amounts first. `rolled_up` is the grouping ID bitmask: 4 for quarter, 2 for category and 1 for plan.
    If `target` is given, the mart stored there is used.
    """
    is_focus = F.col("processor_name") == settings.focus_processor
    return (
        read_mart(Warehouse(spark, source, settings=settings), CARD_INTERCHANGE, target)
        .withColumn("txn_quarter", period_start("txn_month", "quarter"))
        .cube("txn_quarter", "mcc_category", "plan_tier")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("txn_count").alias("txn_count"),
            sum_or_zero("volume_usd").alias("volume_usd"),
            sum_or_zero("total_interchange_usd").alias("total_interchange_usd"),
            sum_or_zero(F.when(is_focus, F.col("volume_usd"))).alias("focus_usd"),
        )
        .select(
            "rolled_up",
            "txn_quarter",
            "mcc_category",
            "plan_tier",
            "txn_count",
            "volume_usd",
            "total_interchange_usd",
            safe_divide("total_interchange_usd", "volume_usd").alias(
                "pooled_interchange_rate"
            ),
            safe_divide("focus_usd", "volume_usd").alias("pooled_helios_share"),
        )
    )


def interchange_mix_shift(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Decompose the quarter-over-quarter change in the pooled interchange rate into mix and rate effects.

    `mix_effect_bps` comes from a change in a processor's volume share, and is positive when volume moves
    to a processor with an above-average rate. `rate_effect_bps` comes from a change in its own rate. Summed
    over a quarter's processors, the two effects equal the change in the pooled rate.
    If `target` is given, the mart stored there is used.
    """
    quarterly = checkpoint(
        read_mart(Warehouse(spark, source), CARD_INTERCHANGE, target)
        .groupBy(
            "processor_name", period_start("txn_month", "quarter").alias("txn_quarter")
        )
        .agg(
            sum_or_zero("volume_usd").alias("volume_usd"),
            sum_or_zero("total_interchange_usd").alias("cost"),
        )
        .where("txn_quarter IS NOT NULL AND volume_usd > 0")
    )
    first_quarter = min_subquery(quarterly, "txn_quarter")
    last_quarter = latest(quarterly, "txn_quarter")
    quarter_window = Window.partitionBy("txn_quarter")
    processor_window = Window.partitionBy("processor_name").orderBy("txn_quarter")
    quarter_volume = exact_sum_over("volume_usd", quarter_window)
    metrics = {
        "volume_share": safe_divide("volume_usd", quarter_volume),
        "rate_bps": safe_divide("cost", "volume_usd") * BASIS_POINTS,
        "pooled_rate_bps": safe_divide(
            exact_sum_over("cost", quarter_window), quarter_volume
        )
        * BASIS_POINTS,
    }
    with_previous = (
        fill_gaps(
            quarterly,
            ["processor_name"],
            "txn_quarter",
            first_quarter,
            last_quarter,
            "3 months",
        )
        .withColumns(metrics)
        .withColumn("before", F.lag(F.struct(*metrics)).over(processor_window))
        .where("volume_share + before.volume_share > 0")
    )
    # A processor active in only one of the two quarters has a single rate, so its whole effect is attributed to mix.
    rate = F.coalesce("rate_bps", "before.rate_bps")
    previous_rate = F.coalesce("before.rate_bps", "rate_bps")
    share = F.col("volume_share")
    previous_share = F.col("before.volume_share")
    rate_premium = (
        rate
        + previous_rate
        - F.col("pooled_rate_bps")
        - F.col("before.pooled_rate_bps")
    ) / 2
    return with_previous.select(
        "txn_quarter",
        "processor_name",
        "volume_usd",
        *metrics,
        ((share - previous_share) * rate_premium).alias("mix_effect_bps"),
        ((rate - previous_rate) * (share + previous_share) / 2).alias(
            "rate_effect_bps"
        ),
    )


def processor_daily_volume(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily approved sales per processor, with month-to-date volume and trailing 28-day share.

    Days without sales are zero-filled so that outages and routing changes are visible.
    """
    daily = checkpoint(
        facts.approved_sales(
            Warehouse(spark, source), "processor_id", "txn_date", "amount_usd"
        )
        .where(
            F.col("processor_id").isNotNull()
            & F.col("txn_date").between(*settings.calendar)
        )
        .groupBy("processor_id", F.col("txn_date").alias("date_day"))
        .agg(
            F.count("*").alias("sale_count"),
            sum_or_zero("amount_usd").alias("volume_usd"),
        )
    )
    filled = fill_gaps(
        daily,
        ["processor_id"],
        "date_day",
        min_subquery(daily, "date_day"),
        latest(daily, "date_day"),
    )

    month_to_date_window = Window.partitionBy(
        "processor_id", period_start("date_day", "month")
    ).orderBy("date_day")
    total_trailing_volume = exact_sum_over(
        "trailing_28d_usd", Window.partitionBy("date_day")
    )
    return filled.withColumns(
        {
            "month_to_date_usd": exact_sum_over("volume_usd", month_to_date_window),
            "trailing_28d_usd": exact_sum_over(
                "volume_usd", trailing_days_window(["processor_id"], "date_day", 28)
            ),
        }
    ).withColumn(
        "trailing_28d_share", safe_divide("trailing_28d_usd", total_trailing_volume)
    )


def holiday_volume_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare daily approved volume in November and December with the rest of the year, by sector."""
    warehouse = Warehouse(spark, source)
    per_org = (
        facts.approved_sales(warehouse, "org_id", "txn_date", "is_q4", "amount_usd")
        .where(F.col("txn_date").isNotNull())
        .groupBy("org_id", F.year("txn_date").cast("bigint").alias("txn_year"), "is_q4")
        .agg(F.count("*").alias("sales"), exact_sum("amount_usd").alias("volume"))
    )
    is_holiday = F.col("is_q4")
    non_holiday_days = F.dayofyear(F.make_date("txn_year", F.lit(10), F.lit(31)))
    return (
        per_org.join(org_dimension_keys(warehouse["organizations"]), "org_id", "left")
        .join(industry_attributes(warehouse["industries"]), "industry_id", "left")
        .groupBy("sector", "txn_year")
        .agg(
            F.sum(F.when(is_holiday, F.col("sales"))).alias("holiday_sales"),
            F.sum(F.when(is_holiday, 0).otherwise(F.col("sales"))).alias("other_sales"),
            (
                sum_or_zero(F.when(is_holiday, F.col("volume"))) / HOLIDAY_SEASON_DAYS
            ).alias("holiday_daily_usd"),
            (
                sum_or_zero(F.when(~is_holiday, F.col("volume"))) / non_holiday_days
            ).alias("other_daily_usd"),
        )
        .where("holiday_sales > 0")
        .withColumn("lift", F.try_divide("holiday_daily_usd", "other_daily_usd"))
    )


def card_volume_by_plan_at_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly approved volume and fees by the merchant's plan at the time of each sale.

    When subscriptions overlap, the latest start takes precedence, with ties broken by highest id. An older
    subscription applies again when a newer one ends. Sales outside any subscription get a null tier.
    """
    warehouse = Warehouse(spark, source)
    subscription_timeline = build_precedence_timeline(
        warehouse["stg_subscriptions"].where(F.col("org_id").isNotNull()),
        "org_id",
        start="started_at",
        end="canceled_at",
        claim=F.struct("started_at", "subscription_id", "plan_id"),
    )
    plans = subscription_timeline.select("org_id", "since", "until", "claim.plan_id")
    tiers = plans.join(plan_attributes(warehouse["plans"]), "plan_id")
    sales = facts.approved_sales(
        warehouse, "org_id", "created_at", "amount_usd", "platform_fee_amount"
    )
    expected_date_range = warehouse.settings.calendar[0], date.today()
    return (
        point_in_time_join(
            sales.where("created_at IS NOT NULL"),
            tiers,
            "org_id",
            "created_at",
            expected_date_range,
        )
        .groupBy(period_start("created_at", "month").alias("txn_month"), "plan_tier")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("org_id").alias("merchant_count"),
            sum_or_zero("amount_usd").alias("volume_usd"),
            sum_or_zero("platform_fee_amount").alias("fee_usd"),
        )
    )


def approx_distinct_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly, trailing three-month and cumulative distinct payers per processor.

    Distinct counts are not additive across months, but HyperLogLog sketches can be merged, so sales
    are scanned once to build one small sketch per processor and month.
    """
    monthly = (
        facts.approved_sales(
            Warehouse(spark, source), "processor_id", "txn_month", "counterparty_id"
        )
        .where(F.col("processor_id").isNotNull() & F.col("txn_month").isNotNull())
        .groupBy("processor_id", "txn_month")
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("counterparty_id", _SKETCH_BITS).alias("payers"),
        )
    )
    processor_window = Window.partitionBy("processor_id").orderBy(
        month_number("txn_month")
    )
    merged_sketch = F.hll_union_agg("payers")
    return monthly.withColumns(
        {
            "payers_month": F.hll_sketch_estimate("payers"),
            "payers_3m": F.hll_sketch_estimate(
                merged_sketch.over(processor_window.rangeBetween(-2, 0))
            ),
            "payers_to_date": F.hll_sketch_estimate(
                merged_sketch.over(processor_window)
            ),
        }
    ).drop("payers")
