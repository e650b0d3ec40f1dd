"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever is kept there survives the loss of any executor.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillmark.session import spark_settings
from tillmark.storage.journal import HadoopFolder

_WRITE_CLEANUP_CONF = {
    # A step's shuffle files are unused once its table is written, so remove them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.interruptOnCancel": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a folder in its warehouse directory."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return (
        folder.rstrip("/")
        if folder
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under a per-application folder, so an application's leftover files expire together."""
    return f"{shared_folder(spark)}/tillmark-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or a new path in the shared folder if none is given."""
    return str(target) if target else new_folder(spark, "target")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a Parquet table in the shared folder and read it back, so it is computed only once.

    Use this for results that grow with the data. The table supports column pruning and has accurate
    size statistics, which Spark uses to decide whether to broadcast it.
    """
    return _write_and_reread(df, new_folder(df.sparkSession, "step"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint in the shared folder.

    Use this for small aggregates and micro-batches: it starts faster than `materialize`, and Spark can clean it up.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


class ScratchSpace:
    """A context manager that deletes the intermediate tables of an iterative or multi-step job on exit.

    It deletes only the tables that it wrote.
    """

    def __init__(self) -> None:
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._tables.values())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result until it is released or the `with` block exits."""
        path = new_folder(df.sparkSession, "scratch")
        with _cleanup_after_write(df.sparkSession):
            self._tables[path] = _write_and_reread(df, path)
        return self._tables[path]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result that is retained after the `with` block exits."""
        with _cleanup_after_write(df.sparkSession):
            return materialize(df)

    def release(self, *dfs: DataFrame) -> None:
        """Delete intermediate tables that will not be read again."""
        for path, stored_df in list(self._tables.items()):
            if any(stored_df is df for df in dfs):
                HadoopFolder(stored_df.sparkSession, path).remove()
                del self._tables[path]


@contextmanager
def _cleanup_after_write(spark: SparkSession) -> Iterator[None]:
    """Clean up a write's shuffle files and cancel any of its jobs that are still running.

    Adaptive query execution abandons a running stage when the other side of its join turns out to be empty.
    Unless cancelled, that stage's tasks would wait for minutes on shuffle files that have been deleted.
    """
    sc = spark.sparkContext
    job_tag = f"tillmark-step-{uuid.uuid4().hex}"
    sc.addJobTag(job_tag)
    try:
        with spark_settings(spark, _WRITE_CLEANUP_CONF):
            yield
    finally:
        sc.removeJobTag(job_tag)
        sc.cancelJobsWithTag(job_tag)


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
