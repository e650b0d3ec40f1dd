"""Parquet tables with atomic commits, so readers never see a partial write.

Spark's built-in overwrite deletes the old files before the new ones exist. Here each write goes to a new
folder, and a small commit record, written last, lists the folders that now make up the table:

    <table>/_data/write=<id>/<partition column>=<value>/*.parquet
    <table>/_versions/<number>.json

If a job fails mid-write, the previous version stays current. Nothing is ever deleted; see
`StoredTable.unused_folders`. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date
from itertools import filterfalse
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.operators.frames import get_shuffle_partitions
from tillmark.storage.journal import HadoopFolder, CommitLog
from tillmark.storage.views import CatalogView

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Incrementally updated tables are partitioned by calendar period or key range, so they have few partitions.
PartitionValue = date | int | None

# Scans skip pages using min/max statistics, so small pages make lookups in sorted files cheap.
_PAGE_ROWS = 2000


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: one folder per `partition_by` value, with rows clustered by `cluster_by`.

    A table that grows with the data needs `spread_by`, a high-cardinality column that distributes a skewed
    partition or cluster across tasks. Without it, each partition is a single file. With neither
    `cluster_by` nor `spread_by`, rows are written without repartitioning or sorting.
    """

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    spread_by: str | None = None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort `df` to limit the file count and make min/max pruning effective."""
        if not self.cluster_by and not self.spread_by:
            return df
        sort_columns = [
            name
            for name in (self.partition_by, *self.cluster_by, self.spread_by)
            if name
        ]
        if self.partition_by and not self.spread_by:
            return df.repartition(
                get_shuffle_partitions(df), self.partition_by
            ).sortWithinPartitions(*sort_columns)
        # Omit the partition count so adaptive query execution scales the number of files to the size of the write.
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def get_partition_values(df: DataFrame, column: str) -> set[PartitionValue]:
    """Collect the distinct values of a partition column."""
    return {row[0] for row in df.select(column).distinct().collect()}


class StoredTable:
    """A versioned Parquet table at `path`. Each write can include `properties`, which are committed with its rows."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._data = f"{path}/_data"
        self._versions = CommitLog(spark, f"{path}/_versions")
        self._views = CommitLog(spark, f"{path}/_views")

    def exists(self) -> bool:
        return self.version() > 0

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no data folders."""
        return not self.folders()

    def folders(self) -> list[str]:
        """Return the paths of the data folders in the current version."""
        record = self._versions.latest()[1]
        return (
            [f"{self._data}/{folder}" for folder in record["folders"]] if record else []
        )

    def partitions(self) -> set[str]:
        """Return the partition values as they appear in folder names."""
        return set(map(_parse_partition_value, self.folders()))

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._versions.latest()[0]

    def properties(self) -> dict[str, Any]:
        """Return the properties of the latest commit, or an empty dict if there is none."""
        record = self._versions.latest()[1]
        return record["properties"] if record else {}

    def read(
        self, partition_values: Collection[PartitionValue] | None = None, skip: int = 0
    ) -> DataFrame:
        """Read the committed rows, preserving the column order and types that were written.

        `partition_values` selects partitions and `skip` omits that many of the oldest folders. Pruned folders are not listed.
        """
        record = self._versions.latest()[1]
        if record is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        folders = record["folders"][skip:]
        if partition_values is not None:
            folders = list(filter(_make_partition_filter(partition_values), folders))
        schema = StructType.fromJson(record["schema"])
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self._data)
        return reader.parquet(
            *[f"{self._data}/{folder}" for folder in folders]
        ).selectExpr(*schema.names)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            self._versions.append(0, _build_commit_record(schema, [], {}))

    def stage(self, df: DataFrame) -> list[str]:
        """Write `df` to new folders that are invisible to readers until committed, and return the folders."""
        write_folder = f"write=w{uuid.uuid4().hex}"
        writer = self.layout.arrange(df).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        partition_column = self.layout.partition_by
        writer.parquet(f"{self._data}/{write_folder}", partitionBy=partition_column)
        return self._partitions_of(write_folder) if partition_column else [write_folder]

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df, lambda folders: [], properties)

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append `df` to the table."""
        self._commit(df, lambda folders: folders, properties)

    def replace_periods(
        self,
        df: DataFrame,
        partition_values: Collection[PartitionValue],
        **properties: Any,
    ) -> None:
        """Overwrite the given partitions with `df`. Files in other partitions are unchanged."""
        self._commit(
            df,
            lambda folders: list(
                filterfalse(_make_partition_filter(partition_values), folders)
            ),
            properties,
        )

    def compact(self, skip: int = 0, **properties: Any) -> None:
        """Compact the small files left by appends, rewriting all but the `skip` oldest folders in one write."""
        self._commit(self.read(skip=skip), lambda folders: folders[:skip], properties)

    def publish(self, view: CatalogView) -> None:
        """Publish the table as a catalog view that is refreshed on every subsequent commit."""
        version, published_views = self._views.latest()
        self._views.append(
            version, {**(published_views or {}), view.name: asdict(view)}
        )
        self._define(view)

    def update_views(self) -> None:
        """Point the published views at the current version, skipping any dropped or reassigned to another table."""
        for view_config in (self._views.latest()[1] or {}).values():
            view = CatalogView(**view_config)
            if view.still_shows(self.spark, self._address()):
                self._define(view)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or aborted writes, for a retention job to delete while no other job is running."""
        write_folders = HadoopFolder(self.spark, self._data).names()
        all_folders = {
            f"{self._data}/{folder}"
            for write_folder in write_folders
            for folder in self._partitions_of(write_folder) or [write_folder]
        }
        return sorted(all_folders.difference(self.folders()))

    def _partitions_of(self, write_folder: str) -> list[str]:
        names = HadoopFolder(self.spark, f"{self._data}/{write_folder}").names()
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _define(self, view: CatalogView) -> None:
        record = self._versions.latest()[1]
        partition_column = self.layout.partition_by
        schema = StructType.fromJson(record["schema"])
        data_uri = self._address()
        partitions_by_write: dict[str, list[str]] = {}
        for folder in record["folders"]:
            write_folder, _, value = folder.partition(f"/{partition_column}=")
            partitions_by_write.setdefault(write_folder, []).append(f"'{value}'")

        cast_columns = ", ".join(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        null_columns = ", ".join(f"NULL AS {field.name}" for field in schema)
        queries = [f"SELECT {cast_columns} FROM (SELECT {null_columns}) WHERE false"]
        for write_folder, active_partitions in partitions_by_write.items():
            # A write folder may contain partitions that a later write has replaced.
            predicate = (
                f"ifnull(string({partition_column}), '{NULL_PARTITION}') IN ({', '.join(active_partitions)})"
                if partition_column
                else "true"
            )
            queries.append(
                f"SELECT {cast_columns} FROM parquet.`{data_uri}/{write_folder}` WHERE {predicate}"
            )
        view.define(self.spark, schema.names, " UNION ALL ".join(queries), data_uri)

    def _address(self) -> str:
        return HadoopFolder(self.spark, self._data).address()

    def _commit(
        self,
        df: DataFrame,
        filter_folders: Callable[[list[str]], list[str]],
        properties: dict[str, Any],
    ) -> None:
        version, record = self._versions.latest()
        retained_folders = filter_folders(record["folders"]) if record else []
        if (
            retained_folders
            and StructType.fromJson(record["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"the new rows do not have the schema of the table at {self.path}"
            )
        self._versions.append(
            version,
            _build_commit_record(
                df.schema, retained_folders + self.stage(df), properties
            ),
        )
        self.update_views()


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _make_partition_filter(
    partition_values: Collection[PartitionValue],
) -> Callable[[str], bool]:
    formatted_values = {
        NULL_PARTITION if value is None else str(value) for value in partition_values
    }
    return lambda folder: _parse_partition_value(folder) in formatted_values


def _build_commit_record(
    schema: StructType, folders: list[str], properties: dict[str, Any]
) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "folders": folders, "properties": properties}
