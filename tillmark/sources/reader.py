"""Read raw sources by name from a folder, a catalog database or caller-supplied DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.concurrency import run_concurrently
from tillmark.sources.conform import conform_to_schema
from tillmark.sources.schemas import (
    SOURCE_COLUMNS,
    STRING,
    TABLE_COLUMNS,
    SOURCE_TO_TABLE,
    stored_schema,
)
from tillmark.storage.journal import HadoopFolder


class Sources:
    """Reads sources using their declared schemas, without dropping or modifying rows.

    By default, small and narrow sources share the `lookups` and `org_records` tables. With
    `shared_tables=False`, each source is read from a table of the same name. File listings are
    cached, so all models in a run see the same rows; create a new `Sources` for each run.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        open_table: Callable[[str], DataFrame],
        shared_tables: bool = True,
        name_in_sql: Callable[[str], str] | None = None,
    ):
        self.spark = spark
        self.location = location
        # Maps a table to a SQL identifier that is valid in any session; None if the tables are session-scoped.
        self.name_in_sql = name_in_sql
        # Feeds that are already deduplicated by id. Reports skip their largest shuffle for these.
        self.deduplicated: frozenset[str] = frozenset()
        self._open = cache(open_table)
        self._shared_tables = shared_tables

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        shared_tables: bool = True,
    ) -> "Sources":
        """Create a reader for tables at `<folder>/<table>.<format>`, each a file or a folder of files."""

        def open_table(table: str) -> DataFrame:
            return spark.read.load(
                f"{folder}/{table}.{file_format}", format=file_format
            )

        def qualify_table(table: str) -> str:
            return f"{file_format}.`{HadoopFolder(spark, folder).address()}/{table}.{file_format}`"

        return cls(spark, folder, open_table, shared_tables, qualify_table)

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, database: str, shared_tables: bool = True
    ) -> "Sources":
        """Create a reader for tables or views named `<database>.<table>`."""

        def qualify_table(table: str) -> str:
            return f"{database}.{table}"

        return cls(
            spark,
            database,
            lambda table: spark.table(qualify_table(table)),
            shared_tables,
            qualify_table,
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> "Sources":
        """Create a reader from existing DataFrames, one for each source that a job needs."""
        return cls(spark, "given DataFrames", frames.__getitem__, shared_tables=False)

    def with_deduplicated(self, feeds: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy that substitutes the given feeds, which must already be deduplicated by id."""
        sources = Sources(
            self.spark,
            f"{self.location} with deduplicated feeds",
            lambda table: feeds[table] if table in feeds else self._open(table),
            self._shared_tables,
        )
        sources.deduplicated = self.deduplicated.union(feeds)
        return sources

    def open_together(self, sources: Iterable[str]) -> None:
        """Prefetch the file listings and schemas of several sources concurrently."""
        tables = {self.table_of(source) for source in sources}
        if len(tables) > 1:
            run_concurrently(self.spark, self._open, tables)

    def table_of(self, source: str) -> str:
        """Return the name of the table that stores a source."""
        if source not in SOURCE_COLUMNS:
            raise KeyError(f"unknown source {source!r}")
        return SOURCE_TO_TABLE[source] if self._shared_tables else source

    def read(self, source: str) -> DataFrame:
        """Read the raw rows of one source."""
        table = self.table_of(source)
        columns = SOURCE_COLUMNS[source]
        if table == source:
            return conform_to_schema(self._open(table), source, columns)
        shared_df = conform_to_schema(
            self._open(table), source, {**columns, "source_name": STRING}
        )
        return shared_df.where(F.col("source_name") == source).drop("source_name")

    def read_table(self, table: str) -> DataFrame:
        """Read a table without filtering by source. A table with no declared schema is returned as is."""
        columns = (SOURCE_COLUMNS | TABLE_COLUMNS).get(table)
        return (
            conform_to_schema(self._open(table), table, columns)
            if columns
            else self._open(table)
        )


# Jobs take either a folder of Parquet tables or a `Sources`.
Source = str | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Resolve a job's `source` argument to a `Sources` instance."""
    return (
        source if isinstance(source, Sources) else Sources.in_folder(spark, str(source))
    )


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table's declared columns as a file stream. Supports partitioned tables and single files."""
    schema = _infer_file_schema(spark, folder, table)
    # Partition folders created after the stream has started must not add columns to its schema.
    reader = spark.readStream.schema(schema or stored_schema(table)).option(
        "recursiveFileLookup", schema is None
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name = f"{table}.parquet"
    # The file stream source accepts a single file only as a glob pattern.
    path = (
        f"{folder}/{{{name}}}"
        if HadoopFolder(spark, folder).holds_file(name)
        else f"{folder}/{name}"
    )
    return reader.parquet(path).select(*TABLE_COLUMNS[table])


def _infer_file_schema(
    spark: SparkSession, folder: str, table: str
) -> StructType | None:
    """Return the file schema of the declared columns, validated as in a batch read, or None if no files exist yet."""
    try:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None
    return StructType(
        [
            df.schema[name]
            for name in conform_to_schema(df, table, TABLE_COLUMNS[table]).columns
        ]
    )
