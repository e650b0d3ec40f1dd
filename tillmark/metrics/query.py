"""Query named metrics with a single filter and aggregation over a mart."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.conditions import is_in_null_safe
from tillmark.functions.dates import GRAINS, period_start
from tillmark.marts.tables import mart_table
from tillmark.metrics.definitions import METRIC_SETS, MetricSet
from tillmark.operators.frames import union_all
from tillmark.sources.reader import Source
from tillmark.warehouse import Warehouse


@dataclass(frozen=True)
class MetricQuery:
    """A query for named metrics from one mart. Unknown names and too fine a grain fail on construction.

    `grain` adds a `metric_time` column holding the first day of each period. `where` maps a dimension
    to a value or a list of values. `between` filters the mart's time column to an inclusive range.
    `with_total` adds a grand-total row and an `is_total` column.
    """

    metrics: Sequence[str]
    group_by: Sequence[str] = ()
    grain: str | None = None
    where: Mapping[str, Any] = field(default_factory=dict)
    between: tuple[date, date] | None = None
    with_total: bool = False

    def __post_init__(self) -> None:
        if not self.metrics:
            raise ValueError("name at least one metric")
        _validate_names(
            "metric",
            self.metrics,
            [name for candidate in METRIC_SETS for name in candidate.metrics],
        )
        metric_set = self.metric_set
        _validate_names(
            f"metric of {metric_set.mart}", self.metrics, metric_set.metrics
        )
        _validate_names(
            "dimension",
            [*self.group_by, *self.where],
            (metric_set.entity, *metric_set.dimensions),
        )
        if self.grain is not None:
            _validate_names(
                "grain", [self.grain], GRAINS[GRAINS.index(metric_set.grain) :]
            )

    @property
    def metric_set(self) -> MetricSet:
        return next(
            candidate
            for candidate in METRIC_SETS
            if self.metrics[0] in candidate.metrics
        )

    def answer(
        self, spark: SparkSession, source: Source, target: str | None
    ) -> DataFrame:
        """Run the query against the stored marts if `target` is set, otherwise against the sources."""
        return (
            self.from_stored(spark, target)
            if target
            else self.from_sources(spark, source)
        )

    def from_sources(self, spark: SparkSession, source: Source) -> DataFrame:
        """Run the query against the raw sources. Spark computes only the part of the mart it needs."""
        return self.over(Warehouse(spark, source)[self.metric_set.mart])

    def from_stored(self, spark: SparkSession, target: str) -> DataFrame:
        """Run the query against the marts that a build wrote to `target`."""
        return self.over(mart_table(spark, target, self.metric_set.mart).read())

    def over(self, mart: DataFrame) -> DataFrame:
        """Run the query against the given mart DataFrame."""
        metric_set = self.metric_set
        for dimension, values in self.where.items():
            mart = mart.where(
                is_in_null_safe(
                    dimension,
                    values if isinstance(values, list | tuple | set) else [values],
                )
            )
        if self.between:
            mart = mart.where(F.col(metric_set.time_column).between(*self.between))

        keys = list(self.group_by)
        if self.grain:
            mart = mart.withColumn(
                "metric_time", period_start(metric_set.time_column, self.grain)
            )
            keys.insert(0, "metric_time")
        selected_metrics = {name: metric_set.metrics[name] for name in self.metrics}
        agg_exprs = [
            metric.aggregate(metric.column).alias(name)
            for name, metric in selected_metrics.items()
        ]

        if not self.with_total:
            return mart.groupBy(*keys).agg(*agg_exprs)
        if not keys:
            return mart.select(F.lit(True).alias("is_total"), *agg_exprs)
        # A placeholder row ensures an empty mart still has a total. Metrics ignore nulls, so no value changes.
        padded = union_all([mart, mart.sparkSession.sql("SELECT true AS is_blank")])
        return (
            padded.groupingSets([keys, []], *keys)
            .agg(
                (F.grouping_id() > 0).alias("is_total"),
                F.bool_or(F.col("is_blank").isNull()).alias("has_rows"),
                *agg_exprs,
            )
            .where("is_total OR has_rows")
            .select("is_total", *keys, *selected_metrics)
        )


def query_metrics(
    spark: SparkSession,
    source: Source,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    grain: str | None = None,
    where: dict[str, Any] | None = None,
    between: tuple[date, date] | None = None,
    with_total: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Query named metrics by time grain, dimensions and filters, using the stored marts if `target` is set."""
    return MetricQuery(
        metrics, group_by, grain, where or {}, between, with_total
    ).answer(spark, source, target)


def _validate_names(
    kind: str, names: Iterable[str], available: Collection[str]
) -> None:
    for name in names:
        if name not in available:
            raise ValueError(
                f"{name!r} is not an available {kind}; choose from {', '.join(available)}"
            )
