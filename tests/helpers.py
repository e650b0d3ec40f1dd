"""Helpers for building small test tables and comparing results with each other or with a reference SQL query."""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.sources.schemas import TABLE_COLUMNS, SOURCE_TO_TABLE, stored_schema
from tillmark.storage.journal import CommitLog


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def build_arrow_table(table: str, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the stored schema. Missing columns are null, but `id` and `loaded_at` get defaults."""
    schema = to_arrow_schema(stored_schema(table))
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"{table} has no column {unknown_columns}"
    with_defaults = [
        {"id": row_id, "loaded_at": at("2026-01-01"), **record}
        for row_id, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(with_defaults, schema)


def write_tables(folder: Path, **sources: Sequence[Mapping]) -> str:
    """Write all raw tables to a directory. Rows are keyed by source or table name; omitted tables are written empty."""
    records_by_table = {table: [] for table in TABLE_COLUMNS}
    for source, records in sources.items():
        table = SOURCE_TO_TABLE.get(source, source)
        records_by_table[table] += (
            records
            if table == source
            else [{"source_name": source, **record} for record in records]
        )
    folder.mkdir(parents=True, exist_ok=True)
    for table, records in records_by_table.items():
        pq.write_table(build_arrow_table(table, records), folder / f"{table}.parquet")
    return str(folder)


def append_raw_file(
    folder: Path, table: str, records: Sequence[Mapping], partition: str = ""
) -> str:
    """Append a Parquet file to a table directory or to one of its partitions."""
    output_dir = folder / f"{table}.parquet" / partition
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table, records),
        output_dir / f"delivery-{len(list(output_dir.iterdir()))}.parquet",
    )
    return str(folder)


def read_raw_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_records(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    return dict(rows(df, key_column, value_column))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_results(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        _sort_records(zip(*(table[name].to_pylist() for name in names)))
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(names, left, right)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"{mismatches} in {dict(zip(names, left))}"


def executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class RowMetrics:
    read: int
    shuffled: int
    written: int


def measure_row_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> RowMetrics:
    """Run an action and count the rows its tasks read, shuffle and write, using a temporary Spark event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(folder),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    return RowMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
    )


@contextmanager
def failing_write(table_name: str, after_commit: bool = False) -> Iterator[None]:
    """Inject and expect a failure once a table's files are written, just before or just after its commit."""
    original_append = CommitLog.append

    def failing_append(commit_log: CommitLog, after: int, record: dict) -> None:
        is_target = Path(commit_log.path).parent.name == table_name
        if after_commit or not is_target:
            original_append(commit_log, after, record)
        if is_target:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(CommitLog, "append", failing_append), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def _sort_records(records) -> list[tuple]:
    def sort_key(value):
        return (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
