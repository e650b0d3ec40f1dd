"""Forecast card volume from a linear trend and holiday seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import facts
from tillmark.config import DEFAULT_AS_OF
from tillmark.functions.amounts import exact_sum, sum_or_zero
from tillmark.functions.dates import timestamp_literal, period_start
from tillmark.marts.dimensions import org_dimension_keys
from tillmark.operators.series import min_subquery, fill_gaps
from tillmark.sources.reader import Source
from tillmark.staging.transactions import HOLIDAY_MONTHS
from tillmark.storage.workspace import checkpoint
from tillmark.warehouse import Warehouse


def card_volume_forecast(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 6,
) -> DataFrame:
    """Forecast approved volume per industry for the `months` months following the month of `as_of`.

    The model is a least-squares regression of daily volume on the date and a November/December indicator.
    All estimates are null if there is too little history to determine the fit.
    """
    warehouse = Warehouse(spark, source)
    history_end = F.date_sub(timestamp_literal(as_of).cast("date"), 1)
    daily = checkpoint(
        facts.approved_sales(warehouse, "org_id", "txn_date", "amount_usd")
        .where(F.col("txn_date") <= history_end)
        .groupBy("org_id", "txn_date")
        .agg(exact_sum("amount_usd").alias("volume"))
        .join(
            org_dimension_keys(warehouse["organizations"]).where(
                "industry_id IS NOT NULL"
            ),
            "org_id",
        )
        .groupBy("industry_id", "txn_date")
        .agg(sum_or_zero("volume").alias("volume"))
    )
    coefficients = _fit_seasonal_trend(
        fill_gaps(
            daily,
            ["industry_id"],
            "txn_date",
            min_subquery(daily, "txn_date"),
            history_end,
        )
    )

    month_start = F.unix_date("forecast_month")
    month_end = F.unix_date(F.last_day("forecast_month"))
    intercept = F.when(_is_holiday("forecast_month"), F.col("holiday_level")).otherwise(
        F.col("usual_level")
    )
    mean_daily_volume = (
        intercept + F.col("daily_trend_usd") * (month_start + month_end) / 2
    )
    forecast_months = [
        F.add_months(period_start(timestamp_literal(as_of), "month"), step + 1)
        for step in range(months)
    ]
    return coefficients.withColumn(
        "forecast_month", F.explode(F.array(*forecast_months))
    ).select(
        "industry_id",
        "forecast_month",
        (mean_daily_volume * (month_end - month_start + 1)).alias("forecast_usd"),
        "daily_trend_usd",
        (F.col("holiday_level") - F.col("usual_level")).alias("holiday_effect_usd"),
    )


def _fit_seasonal_trend(series: DataFrame) -> DataFrame:
    """Fit a least-squares model per industry, with a shared slope and a separate intercept for each season."""
    day = F.unix_date("txn_date")
    is_holiday = F.col("is_holiday")
    season_stats = series.groupBy(
        "industry_id", _is_holiday("txn_date").alias("is_holiday")
    ).agg(
        F.avg(day).alias("mean_day"),
        F.avg("volume").alias("mean_volume"),
        F.regr_sxx("volume", day).alias("day_squares"),
        F.regr_sxy("volume", day).alias("products"),
    )
    slope = F.when(
        F.count("*") == 2, F.try_divide(F.sum("products"), F.sum("day_squares"))
    )

    def compute_intercept(in_season: Column) -> Column:
        return F.max(F.when(in_season, F.col("mean_volume"))) - slope * F.max(
            F.when(in_season, F.col("mean_day"))
        )

    return season_stats.groupBy("industry_id").agg(
        slope.alias("daily_trend_usd"),
        compute_intercept(~is_holiday).alias("usual_level"),
        compute_intercept(is_holiday).alias("holiday_level"),
    )


def _is_holiday(date_col: str) -> Column:
    return F.month(date_col).isin(*HOLIDAY_MONTHS)
