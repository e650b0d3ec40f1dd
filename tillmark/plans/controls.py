"""Control totals for reconciling stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.catalog import Model
from tillmark.functions.amounts import exact_sum
from tillmark.operators.frames import create_local_df, union_all
from tillmark.warehouse import Warehouse


def compute_control_totals(warehouse: Warehouse, models: Iterable[Model]) -> DataFrame:
    """Compute each model's `row_count`, `partition_count` and `control_total` in a single Spark job."""
    models = list(models)
    # Add a zero-weight row per model so that empty models still appear in the result.
    dfs = [
        create_local_df(
            warehouse.spark,
            [(model.name, 0, None, None) for model in models],
            "model string, weight bigint, partition string, control double",
        )
    ]
    for model in models:
        partition_column = model.layout.partition_by
        partition_value = (
            F.coalesce(F.col(partition_column).cast("string"), F.lit("null"))
            if partition_column
            else F.lit(None)
        )
        control_value = (
            F.col(model.control_column) if model.control_column else F.lit(None)
        )
        dfs.append(
            warehouse[model.name].select(
                F.lit(model.name).alias("model"),
                F.lit(1).alias("weight"),
                partition_value.alias("partition"),
                control_value.cast("double").alias("control"),
            )
        )
    return (
        union_all(dfs)
        .groupBy("model")
        .agg(
            F.sum("weight").alias("row_count"),
            F.count_distinct("partition").alias("partition_count"),
            exact_sum("control").alias("control_total"),
        )
    )
