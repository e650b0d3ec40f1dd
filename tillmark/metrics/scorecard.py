"""Export all named metrics to a single monthly table for dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import month_number
from tillmark.metrics.definitions import METRIC_SETS, MetricSet
from tillmark.metrics.query import MetricQuery
from tillmark.operators.frames import union_all
from tillmark.storage.tables import TableLayout, StoredTable


def export_metric_scorecard(spark: SparkSession, target: str) -> DataFrame:
    """Overwrite `metric_scorecard` in `target` with each metric's label, monthly value and prior-period values.

    Reads each stored mart once and never reads the sources. Prior-period values are from exactly one
    and twelve calendar months earlier, and are null if that month has no row.
    """

    def lag_by_months(months: int) -> Column:
        lag_window = (
            Window.partitionBy("metric")
            .orderBy(month_number("metric_time"))
            .rangeBetween(-months, -months)
        )
        return F.when(F.col("metric_time").isNotNull(), F.max("value").over(lag_window))

    monthly = union_all(
        _compute_monthly_metrics(spark, target, metric_set)
        for metric_set in METRIC_SETS
    )
    lag_cols = {
        "previous_month_value": lag_by_months(1),
        "previous_year_value": lag_by_months(12),
    }
    table = StoredTable(
        spark,
        f"{target}/metric_scorecard",
        TableLayout(cluster_by=("metric", "metric_time")),
    )
    table.replace(monthly.withColumns(lag_cols))
    return table.read()


def _compute_monthly_metrics(
    spark: SparkSession, target: str, metric_set: MetricSet
) -> DataFrame:
    stack_args = [
        expr
        for name, metric in metric_set.metrics.items()
        for expr in (F.lit(name), F.lit(metric.label), F.col(name).cast("double"))
    ]
    wide = MetricQuery(list(metric_set.metrics), grain="month").from_stored(
        spark, target
    )
    long = wide.select(
        "metric_time",
        F.stack(F.lit(len(metric_set.metrics)), *stack_args).alias(
            "metric", "label", "value"
        ),
    )
    return long.select(
        "metric", "metric_time", F.lit(metric_set.mart).alias("model"), "label", "value"
    )
