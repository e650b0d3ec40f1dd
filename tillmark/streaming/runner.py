"""Shared streaming utilities: trigger configuration, checkpointing and an exactly-once sink."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.frames import create_local_df
from tillmark.sources.reader import read_stream
from tillmark.storage.merge import upsert
from tillmark.storage.tables import StoredTable
from tillmark.storage.workspace import checkpoint

# State grows with the number of orgs and payments, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job. By default, the job processes all available files and stops.

    With an `interval` such as "5 minutes", it keeps running. `files_per_batch` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, source: str, table: str) -> DataFrame:
        return read_stream(spark, source, table, self.files_per_batch)


DEFAULT_TRIGGER = Pace()


def run_stream(
    stream_df: DataFrame,
    table: StoredTable,
    on_batch: Callable[[DataFrame, int], None],
    trigger: Pace,
) -> None:
    """Pass each micro-batch's new or updated rows to `on_batch`, which must be idempotent.

    A batch is recomputed each time it is read, so `on_batch` should read it only once.
    The stream's checkpoint is stored in the target table's directory so that the two move together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches use a cloned session with AQE disabled. The union rebinds them to the original session.
        empty_df = create_local_df(table.spark, [], batch_df.schema.toDDL())
        on_batch(empty_df.union(batch_df), batch_id)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger_options)
    )
    with _apply_conf_defaults(table.spark, _ROCKSDB_STATE_CONF):
        query = writer.start(checkpointLocation=f"{table.path}/_stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: StoredTable, keys: Sequence[str], trigger: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into `table`, rewriting only the partitions whose groups changed."""
    table.create_if_missing(aggregate_df.schema)
    run_stream(
        aggregate_df,
        table,
        lambda changes_df, _: upsert(table, checkpoint(changes_df), keys),
        trigger,
    )
    return table.read()


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A streaming query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
