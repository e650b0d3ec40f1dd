"""Permanent streaming state, stored in a table instead of the executors' state store."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillmark.storage.pruning import build_pruning_predicate
from tillmark.storage.tables import TableLayout, PartitionValue, StoredTable


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed, based on the table's `batch` property."""
    return table.properties().get("batch", -1) < batch_id


class Ledger:
    """An append-only table with the schema of `stream_df`, partitioned by `month`.

    Files are sorted by `sort_columns`, which must be integer columns with an ID column last. A batch
    reads only the relevant partitions and skips pages outside its value ranges. Small batch folders are
    compacted once `merge_after` of them accumulate, so each row is written at most twice.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        path: str,
        *sort_columns: str,
        merge_after: int = 200
    ):
        self.table = StoredTable(
            stream_df.sparkSession,
            path,
            TableLayout("month", sort_columns[:-1], sort_columns[-1]),
        )
        self.table.create_if_missing(stream_df.schema)
        self._merge_after = merge_after

    def read(
        self, months: Collection[PartitionValue], **prune_by: DataFrame
    ) -> DataFrame:
        """Read the given month partitions. `prune_by` maps each column to a DataFrame of all its required values."""
        df = self.table.read(months)
        for column, values_df in prune_by.items() if df.inputFiles() else ():
            df = df.where(build_pruning_predicate(values_df, column))
        return df

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        if is_batch_pending(self.table, batch_id):
            compacted_count = self._merge_if_due()
            self.table.append(
                batch_df,
                batch=batch_id,
                batch_start=len(self.table.folders()),
                merged=compacted_count,
            )
        return self.table.read(skip=self.table.properties()["batch_start"])

    def _merge_if_due(self) -> int:
        """Run compaction if the threshold is reached, and return the number of leading compacted folders."""
        properties = self.table.properties()
        compacted_count = properties.get("merged", 0)
        if len(self.table.folders()) - compacted_count < self._merge_after:
            return compacted_count
        self.table.compact(skip=compacted_count, **properties)
        return len(self.table.folders())
