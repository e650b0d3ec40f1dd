"""Generic data quality checks: list the violations of one check, or count failures for many in a single pass."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillmark.operators.frames import create_local_df, union_all

# A failed `error` check blocks downstream models. A failed `warn` check is only reported.
ERROR = "error"
WARN = "warn"
PASS = "pass"
# The status of a check whose table does not exist.
MISSING = "missing"

REPORT_SCHEMA = "table_name string, column_name string, check_name string, severity string, failures bigint, status string"


class Tables(Protocol):
    """A lookup from table name to DataFrame, such as a `Warehouse` or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"severity must be {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )


class RowCheck(Check):
    """A check that counts one failure for each invalid row."""

    name: ClassVar[str]

    def suspect(self) -> Column:
        raise NotImplementedError

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.where(self.suspect())


class ValueCheck(Check):
    """A check that counts one failure for each value that matches `suspect` in more than `tolerated` rows."""

    name: ClassVar[str]
    tolerated: ClassVar[int]

    def suspect(self) -> Column:
        raise NotImplementedError

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the values that fail the check, with their row counts as `n_records`."""
        counts_df = (
            df.where(self.suspect())
            .groupBy(self.column)
            .agg(F.count("*").alias("n_records"))
        )
        return counts_df.where(F.col("n_records") > self.tolerated)


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def suspect(self) -> Column:
        return F.col(self.column).isNull()


class NonNegative(RowCheck):
    """Check that the column contains no negative values. Nulls are ignored."""

    name = "non_negative"

    def suspect(self) -> Column:
        return F.col(self.column) < 0


class _RowCount(RowCheck):
    """A pseudo-check that counts a table's rows in the same scan as its other checks."""

    name = "every_row"

    def suspect(self) -> Column:
        return F.lit(True)


class Unique(ValueCheck):
    """Check that the column contains no duplicates. Nulls are ignored."""

    name = "unique"
    tolerated = 1

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull()


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that every value exactly matches one of `values`. Nulls are ignored."""

    name = "accepted_values"
    tolerated = 0
    values: tuple

    def suspect(self) -> Column:
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(
            list(self.values)
        )


@dataclass(frozen=True)
class Assertion(Check):
    """A table-level check. `verdict` returns one row with the boolean column `passed`."""

    name: str
    verdict: Callable[[DataFrame], DataFrame]


AnyCheck = RowCheck | ValueCheck | Assertion

# Maps a check to an equivalent check that is known to produce the same failures.
CheckNormalizer = Callable[[AnyCheck], AnyCheck]


def run_checks(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[AnyCheck],
    normalizer: CheckNormalizer | None = None,
) -> DataFrame:
    """Return one row per check with its failure count and status. A failing check does not stop the others.

    Each table is scanned once for all its column checks, and all tables share one shuffle. Checks that
    `normalizer` maps to the same check are evaluated once.
    """
    if not checks:
        return create_local_df(spark, [], REPORT_SCHEMA)

    normalized_checks = [
        replace(normalizer(check) if normalizer else check, severity=ERROR)
        for check in checks
    ]
    check_ids = {check: check_id for check_id, check in enumerate(normalized_checks)}
    column_checks: dict[str, dict[int, RowCheck | ValueCheck]] = {}
    candidate_dfs = []
    for check, check_id in check_ids.items():
        if isinstance(check, Assertion):
            failed_df = check.verdict(tables[check.table]).where("NOT passed")
            candidate_dfs.append(failed_df.select(F.lit(check_id).alias("check")))
        else:
            column_checks.setdefault(check.table, {})[check_id] = check
    candidate_dfs += [
        _find_candidate_failures(tables[table], checks_by_id)
        for table, checks_by_id in column_checks.items()
    ]

    row_count = F.col("count")
    max_occurrences = F.col("tolerated")
    failure_counts_df = (
        union_all(
            [
                create_local_df(
                    spark, [], "check int, tolerated int, number bigint, text string"
                ),
                *candidate_dfs,
            ]
        )
        .groupBy("check", "tolerated", "number", "text")
        .count()
        .groupBy("check")
        .agg(
            F.sum(
                F.when(max_occurrences.isNull(), row_count).when(
                    row_count > max_occurrences, 1
                )
            ).alias("failures")
        )
    )
    metadata_df = create_local_df(
        spark,
        [
            (
                check_ids[normalized],
                original.table,
                original.column,
                original.name,
                original.severity,
            )
            for original, normalized in zip(checks, normalized_checks)
        ],
        "check int, table_name string, column_name string, check_name string, severity string",
    )
    return (
        metadata_df.join(failure_counts_df, "check", "left")
        .fillna(0, ["failures"])
        .withColumn(
            "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
        )
        .drop("check")
    )


def run_checks_with_row_counts(
    spark: SparkSession,
    tables: Tables,
    checks: Sequence[AnyCheck],
    tables_to_count: Iterable[str],
    normalizer: CheckNormalizer | None = None,
) -> tuple[list[Row], dict[str, int]]:
    """Return the collected `run_checks` results and the row counts of `tables_to_count`, computed in one pass."""
    results = run_checks(
        spark,
        tables,
        [*checks, *(_RowCount(name, "*") for name in tables_to_count)],
        normalizer,
    ).collect()
    row_counts = {
        result.table_name: result.failures
        for result in results
        if result.check_name == _RowCount.name
    }
    return [
        result for result in results if result.check_name != _RowCount.name
    ], row_counts


def _find_candidate_failures(
    df: DataFrame, checks_by_id: dict[int, RowCheck | ValueCheck]
) -> DataFrame:
    """Return one row per check and row matching its `suspect` predicate. Only value checks retain the value."""
    check_id_exprs = [
        F.when(check.suspect(), check_id) for check_id, check in checks_by_id.items()
    ]
    flagged_df = df.withColumn("_check", F.explode(F.array(*check_id_exprs))).where(
        F.col("_check").isNotNull()
    )

    cases_by_column: dict[str, list[Column]] = {}
    for check_id, check in checks_by_id.items():
        if isinstance(check, ValueCheck):
            matches_check = F.col("_check") == check_id
            is_integer = isinstance(df.schema[check.column].dataType, IntegralType)
            output_column, data_type = (
                ("number", "bigint") if is_integer else ("text", "string")
            )
            cases_by_column.setdefault(output_column, []).append(
                F.when(matches_check, F.col(check.column).cast(data_type))
            )
            cases_by_column.setdefault("tolerated", []).append(
                F.when(matches_check, check.tolerated)
            )
    return flagged_df.select(
        F.col("_check").alias("check"),
        *[
            F.coalesce(*cases).alias(output_column)
            for output_column, cases in cases_by_column.items()
        ],
    )
