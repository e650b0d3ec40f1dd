"""Daily exchange rate lookup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.operators.joins import join_lookup
from tillmark.operators.picks import latest_per_key
from tillmark.storage.workspace import materialize


class DailyRates:
    """As-of lookup of each currency's latest positive rate on or before a date, with no staleness limit.

    Ties on a date are broken by the highest id. USD is always 1, and currency codes must match exactly. Rates
    are forward-filled to daily grain once, so a conversion is an equi-join that preserves the row count.
    """

    def __init__(self, fx_rates: DataFrame):
        valid_rates = fx_rates.where(
            "usd_per_unit > 0 AND rate_date IS NOT NULL AND currency_code IS NOT NULL"
        )
        self._last_day = F.lit(valid_rates.agg(F.max("rate_date")).first()[0]).cast(
            "date"
        )
        next_rate_date = F.lead("rate_date").over(
            Window.partitionBy("currency_code").orderBy("rate_date")
        )
        self._calendar = materialize(
            latest_per_key(valid_rates, ["currency_code", "rate_date"], ["id"])
            .withColumn(
                "until", F.coalesce(F.date_sub(next_rate_date, 1), self._last_day)
            )
            .select(
                "currency_code",
                F.explode(F.sequence("rate_date", "until")).alias("rate_day"),
                "usd_per_unit",
            )
        )

    def added_to(
        self, df: DataFrame, day: Column, output_column: str = "rate"
    ) -> DataFrame:
        """Add the USD-per-unit rate for each row's `currency_code` on `day`, or null if no rate is available."""
        keyed_df = df.withColumn(
            "rate_day", F.when(day > self._last_day, self._last_day).otherwise(day)
        )
        rate = F.when(F.col("currency_code") == "USD", 1.0).otherwise(
            F.col("usd_per_unit")
        )
        joined_df = join_lookup(
            keyed_df, self._calendar, ["currency_code", "rate_day"], "left"
        )
        return joined_df.withColumn(output_column, rate).drop(
            "rate_day", "usd_per_unit"
        )
