"""Time spine: the calendar table used to align daily time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.config import DEFAULT_SETTINGS, Settings


def time_spine(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return one `date_day` row for each day in the configured calendar range."""
    start_date, end_date = settings.calendar
    day_offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_day")
    )
