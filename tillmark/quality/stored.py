"""Audit and compare stored marts without reading their sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.catalog import MART, Model, get_models_by_tag
from tillmark.marts.tables import mart_table
from tillmark.operators.frames import create_local_df, union_all
from tillmark.quality.checks import MISSING, run_checks_with_row_counts
from tillmark.quality.suites import MART_CHECKS
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.workspace import ScratchSpace, checkpoint, resolve_target

# Tolerance for comparing doubles: relative to the larger magnitude, or absolute when both are below 1.
TOLERANCE = 1e-9

_AUDIT_SCHEMA = (
    "audit_number bigint, table_name string, column_name string, check_name string, severity string, "
    "rows_checked bigint, failures bigint, status string, previous_failures bigint, regressed boolean"
)


def audit_history(spark: SparkSession, target: str) -> StoredTable:
    """Return the table that stores all audit results for a target."""
    return StoredTable(spark, f"{target}/audit_history")


def audit_stored_marts(spark: SparkSession, target: str) -> DataFrame:
    """Check the marts stored in `target` and flag checks with more failures than in the previous audit.

    No mart is built or modified. The result is also appended to the target's `audit_history`. A check
    whose table or column does not exist has the status `missing` and a null failure count.
    """
    tables = {
        check.table: mart_table(spark, target, check.table) for check in MART_CHECKS
    }
    marts = {name: table.read() for name, table in tables.items() if table.exists()}
    runnable = [
        check
        for check in MART_CHECKS
        if check.table in marts and check.column in marts[check.table].columns
    ]
    results, row_counts = run_checks_with_row_counts(spark, marts, runnable, marts)
    results_by_check = {
        result[:3]: (result.failures, result.status) for result in results
    }

    history = audit_history(spark, target)
    last_audit_number = history.version()
    last_audit = (
        history.read(skip=last_audit_number - 1).collect() if last_audit_number else []
    )
    failure_baseline = {result[1:4]: result.failures for result in last_audit}

    records = []
    for check in MART_CHECKS:
        key = check.table, check.column, check.name
        (failures, status), previous_failures = results_by_check.get(
            key, (None, MISSING)
        ), failure_baseline.get(key)
        regressed = (
            None not in (failures, previous_failures) and failures > previous_failures
        )
        outcome = (
            row_counts.get(check.table),
            failures,
            status,
            previous_failures,
            regressed,
        )
        records.append((last_audit_number + 1, *key, check.severity, *outcome))
    audit = create_local_df(spark, records, _AUDIT_SCHEMA)
    history.append(audit.coalesce(1))
    return audit


def mart_differences(spark: SparkSession, target: str) -> StoredTable:
    """Return the diff table, which lists each differing `row_key` with its `change` and `changed_columns`."""
    return StoredTable(
        spark,
        f"{target}/mart_differences",
        TableLayout("model", ("change",), "row_key"),
    )


def compare_mart_builds(
    spark: SparkSession, production: str, development: str, target: str | None = None
) -> DataFrame:
    """Diff a development build against production before release, counting changed values per mart column.

    Rows are matched on the mart's grain using null-safe equality. A key duplicated on either side is
    `ambiguous` and is not compared. A column missing from one side is treated as null there. The keys of added,
    removed, changed and ambiguous rows are written to `mart_differences` in `target`, a separate directory.
    """
    target = resolve_target(spark, target)
    if target.rstrip("/") in (
        str(production).rstrip("/"),
        str(development).rstrip("/"),
    ):
        raise ValueError(
            "the differences need a target apart from the builds that are compared"
        )
    combined_by_model = {
        model: union_all(
            mart_table(spark, build, model.name)
            .read()
            .withColumn("_is_new", F.lit(is_new))
            for build, is_new in ((production, False), (development, True))
        )
        for model in get_models_by_tag(MART)
        if model.grain
    }
    with ScratchSpace() as scratch:
        diffs = scratch.store(
            union_all(
                _diff_by_key(model, df) for model, df in combined_by_model.items()
            )
        )
        mart_differences(spark, target).replace(diffs.where("change <> 'none'"))
        change_counts = checkpoint(
            diffs.groupBy("model", "change", "changed_columns").count()
        )

    def count_keys(*change_types: str) -> Column:
        return F.sum(F.when(F.col("change").isin(*change_types), F.col("count")))

    per_model = change_counts.groupBy("model").agg(
        count_keys("none", "changed").alias("matched_keys"),
        count_keys("removed").alias("only_production"),
        count_keys("added").alias("only_development"),
        count_keys("ambiguous").alias("ambiguous_keys"),
    )
    column_changes = change_counts.withColumn(
        "column_name", F.explode("changed_columns")
    )
    per_column = column_changes.groupBy("model", "column_name").agg(
        F.sum("count").alias("changed_values")
    )
    columns = [
        (model.name, name)
        for model, df in combined_by_model.items()
        for name in df.drop("_is_new").columns
    ]
    columns_df = create_local_df(spark, columns, "model string, column_name string")
    return (
        columns_df.join(per_model, "model", "left")
        .join(per_column, ["model", "column_name"], "left")
        .fillna(0)
    )


def _diff_by_key(model: Model, df: DataFrame) -> DataFrame:
    """Classify the change for each key. A single aggregation pairs both sides, so duplicate keys cannot fan out."""
    dtypes = dict(df.drop("_is_new").dtypes)
    is_new = F.col("_is_new")
    paired = df.groupBy(*model.grain).agg(
        F.count_if(~is_new).alias("old_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.any_value(F.when(~is_new, F.struct(*dtypes)), True).alias("old"),
        F.any_value(F.when(is_new, F.struct(*dtypes)), True).alias("new"),
    )
    changed_cols = F.array_compact(
        F.array(
            *[F.when(_differs(name, dtype), name) for name, dtype in dtypes.items()]
        )
    )
    change = (
        F.when(F.greatest("old_rows", "new_rows") > 1, "ambiguous")
        .when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.size("changed_columns") > 0, "changed")
    )
    row_key = F.to_json(F.struct(*model.grain), {"ignoreNullFields": "false"})
    return paired.withColumn(
        "changed_columns", F.when(F.expr("old_rows = 1 AND new_rows = 1"), changed_cols)
    ).select(
        F.lit(model.name).alias("model"),
        F.when(change.isNotNull(), row_key).alias("row_key"),
        change.otherwise("none").alias("change"),
        "changed_columns",
    )


def _differs(column: str, dtype: str) -> Column:
    old = F.col(f"old.{column}")
    new = F.col(f"new.{column}")
    if dtype != "double":
        return ~old.eqNullSafe(new)
    exceeds_tolerance = F.abs(old - new) > TOLERANCE * F.greatest(
        F.lit(1.0), F.abs(old), F.abs(new)
    )
    return F.coalesce(exceeds_tolerance, ~old.eqNullSafe(new))
