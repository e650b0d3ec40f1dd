import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import executed_plan, rows
from tillmark.operators.frames import create_local_df
from tillmark.storage.journal import CommitLog
from tillmark.storage.merge import KeyedTable, upsert
from tillmark.storage.pruning import build_pruning_predicate
from tillmark.storage.tables import TableLayout, StoredTable
from tillmark.storage.views import CatalogView
from tillmark.storage.workspace import (
    ScratchSpace,
    materialize,
    resolve_target,
    shared_folder,
)

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def monthly(spark):
    return lambda *records: create_local_df(
        spark, records, "month date, id int, note string"
    )


@pytest.fixture
def table(spark, target):
    return StoredTable(spark, target, TableLayout("month", ("id",)))


def get_partition_files(table, month):
    return {path for path in table.read().inputFiles() if f"month={month}" in path}


def test_round_trip_preserves_column_order_and_null_partitions(table, monthly):
    input_df = monthly((JAN, 1, "a"), (None, 2, None))
    table.replace(input_df, origin="test")
    assert table.read().dtypes == input_df.dtypes
    assert rows(table.read()) == rows(input_df)
    assert table.properties() == {"origin": "test"}


def test_replace_overwrites_all_existing_rows(table, monthly):
    table.replace(monthly((JAN, 1, "a"), (FEB, 2, "b")))
    table.replace(monthly((FEB, 3, "c")))
    assert rows(table.read()) == [(FEB, 3, "c")]
    table.replace(monthly())
    assert table.read().columns == ["month", "id", "note"]
    assert table.read().isEmpty()


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, monthly):
    table.replace(monthly((JAN, 1, "a")))
    failing_df = monthly((JAN, 2, "b"), (FEB, 3, "c")).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            failing_df.withColumn(
                "note",
                F.when(F.col("id") == 3, F.raise_error("disk full")).otherwise("x"),
            )
        )
    table.stage(monthly((MAR, 4, "never committed")))
    assert rows(table.read()) == [(JAN, 1, "a")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(table, monthly):
    table.replace(monthly((JAN, 1, "old")))
    snapshot_df = table.read()
    table.replace(monthly((JAN, 1, "new")))
    assert rows(snapshot_df, "note") == [("old",)]


def test_replace_periods_leaves_other_partitions_untouched(table, monthly):
    table.replace(monthly((JAN, 1, "a"), (FEB, 2, "b"), (MAR, 3, "c"), (None, 4, "d")))
    january_files = get_partition_files(table, JAN)
    table.replace_periods(monthly((FEB, 5, "e")), {FEB, MAR, None})
    assert rows(table.read()) == [(JAN, 1, "a"), (FEB, 5, "e")]
    assert get_partition_files(table, JAN) == january_files
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "month=2025-02-01",
        "month=2025-03-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_upsert_rewrites_only_affected_partitions(table, monthly):
    upsert(
        table, monthly((JAN, 1, "a"), (FEB, 2, "b"), (None, None, "c")), ["month", "id"]
    )
    january_files = get_partition_files(table, JAN)
    upsert(
        table,
        monthly((FEB, 2, None), (None, None, "d"), (MAR, 3, "e")),
        ["month", "id"],
    )
    assert rows(table.read()) == [
        (None, None, "d"),
        (JAN, 1, "a"),
        (FEB, 2, None),
        (MAR, 3, "e"),
    ]
    assert get_partition_files(table, JAN) == january_files
    with pytest.raises(ValueError, match="KeyedTable"):
        upsert(table, monthly(), ["id"])


def test_keyed_table_adapts_ranges_to_key_distribution_and_rewrites_only_affected_ranges(
    spark, target
):
    def make_batch(count, key_expr, note):
        return spark.range(count).selectExpr(f"{key_expr} AS key", f"'{note}' AS note")

    sparse_df = make_batch(5000, "xxhash64(id)", "a")
    dense_df = make_batch(3000, "id", "b")
    boundary_df = make_batch(2, "shiftleft(1L, 63) ^ -id", "c")
    table = KeyedTable(sparse_df, target, "key")
    expected = {}
    for batch in (
        sparse_df,
        dense_df,
        boundary_df,
        make_batch(0, "id", "d"),
        make_batch(1, "id", "e"),
    ):
        files_before = set(table.read().inputFiles())
        table.merge(batch)
        expected |= dict(rows(batch))
        assert rows(table.read()) == sorted(expected.items())
    files_after = set(table.read().inputFiles())
    assert len(files_before - files_after) == 1
    assert (
        max(
            pq.read_metadata(path.removeprefix("file://")).num_rows
            for path in files_after
        )
        < 800
    )


def test_pruning_predicate_covers_batch_values_and_excludes_large_gaps(spark):
    values = [None, -(2**63), *range(0, 1000, 7), 2**63 - 1]
    batch = create_local_df(spark, [(value,) for value in values], "id long")
    assert batch.where(build_pruning_predicate(batch, "id")).count() == len(values) - 1
    assert (
        spark.range(-5000, 5000).where(build_pruning_predicate(batch, "id")).count()
        == 995
    )
    assert batch.where(build_pruning_predicate(batch.limit(0), "id")).isEmpty()


def test_append_rejects_schema_mismatch(table, monthly):
    table.append(monthly((JAN, 1, "a")))
    with pytest.raises(ValueError, match="schema"):
        table.append(monthly((JAN, 2, "b")).drop("note"))


def test_filter_on_partition_column_prunes_partitions(table, monthly):
    table.replace(monthly((JAN, 1, "a"), (FEB, 2, "b")))
    partition_filters = executed_plan(table.read().where(F.col("month") == FEB)).split(
        "PartitionFilters: "
    )[1]
    assert "2025-02-01" in partition_filters.split("]")[0]


def test_large_partition_is_split_into_sorted_files(spark, target, as_if_large):
    table = StoredTable(spark, target, TableLayout("month", ("tier",), "id"))
    table.replace(
        spark.range(4000).select(
            F.lit(JAN).alias("month"), (F.col("id") % 2).alias("tier"), "id"
        )
    )
    files = [
        pq.read_table(path, columns=["tier", "id"]).to_pylist()
        for path in Path(target).rglob("*.parquet")
    ]
    runs = sorted([(row["tier"], row["id"]) for row in file] for file in files)
    assert max(map(len, runs)) < 1000
    assert [row for run in runs for row in run] == sorted(
        (id_ % 2, id_) for id_ in range(4000)
    )


def test_published_view_tracks_commits_until_reassigned_to_another_table(
    spark, table, monthly, target
):
    table.replace(monthly())
    table.publish(
        CatalogView("monthly_notes", "Someone's notes", {"note": "What was noted"})
    )
    assert (
        spark.table("monthly_notes").dtypes,
        rows(spark.table("monthly_notes")),
    ) == (table.read().dtypes, [])

    reopened_table = StoredTable(spark, target, table.layout)
    reopened_table.replace(monthly((JAN, 1, "a"), (FEB, 2, "b"), (None, 3, "c")))
    reopened_table.replace_periods(monthly((None, 4, "d")), {FEB, None})
    assert rows(spark.table("monthly_notes")) == [(None, 4, "d"), (JAN, 1, "a")]
    assert spark.catalog.getTable("monthly_notes").description == "Someone's notes"
    assert spark.catalog.listColumns("monthly_notes")[2].description == "What was noted"

    new_table = StoredTable(spark, f"{target}-successor")
    new_table.replace(monthly((MAR, 5, "e")))
    new_table.publish(CatalogView("monthly_notes"))
    reopened_table.replace(monthly())
    assert rows(spark.table("monthly_notes")) == [(MAR, 5, "e")]


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_commit_log_returns_latest_entry(spark, target):
    commit_log = CommitLog(spark, target)
    assert commit_log.latest() == (0, None)
    for version in range(1, 19):
        commit_log.append(version - 1, {"number": version})
        assert commit_log.latest() == (version, {"number": version})


def test_read_lists_only_requested_partitions(table, monthly):
    table.replace(monthly((JAN, 1, "a"), (FEB, 2, "b"), (None, 3, "c")))
    selected_df = table.read({JAN, MAR, None})
    assert (rows(selected_df, "id"), len(selected_df.inputFiles())) == ([(1,), (3,)], 2)


def test_commit_log_rejects_conflicting_commit(spark, target):
    commit_log = CommitLog(spark, target)
    commit_log.append(0, {"writer": 1})
    with pytest.raises(FileExistsError):
        commit_log.append(0, {"writer": 2})
    assert commit_log.latest() == (1, {"writer": 1})


def test_scratch_space_is_under_checkpoint_dir(spark):
    assert resolve_target(spark, None).startswith(shared_folder(spark))
    assert resolve_target(spark, None) != resolve_target(spark, None)
    assert "Range" not in executed_plan(materialize(spark.range(3)))


def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_warehouse_dir():
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    assert (
        shared_folder(SimpleNamespace(conf=warehouse_conf))
        == "hdfs:///warehouse/_scratch"
    )
    assert (
        shared_folder(
            SimpleNamespace(
                conf=warehouse_conf | {"spark.checkpoint.dir": "hdfs:///work/"}
            )
        )
        == "hdfs:///work"
    )


def test_scratch_tables_are_deleted_on_exit_unless_kept(spark):
    with ScratchSpace() as scratch:
        intermediate_df = scratch.store(spark.range(3))
        folder = Path(intermediate_df.inputFiles()[0].removeprefix("file://")).parent
        result = scratch.keep(intermediate_df)
        assert folder.exists()
    assert not folder.exists()
    assert rows(result) == [(0,), (1,), (2,)]


def test_join_with_empty_side_leaves_no_orphaned_jobs(spark, as_if_large):
    slow_df = spark.range(10**10, numPartitions=1).where("xxhash64(id) = 0")
    empty_df = spark.range(5, numPartitions=1).where("xxhash64(id) = 0")
    with ScratchSpace() as scratch:
        assert scratch.store(empty_df.join(slow_df, "id")).isEmpty()
    deadline = time.monotonic() + 10
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        assert time.monotonic() < deadline
        time.sleep(0.05)
