"""Upserts that read and rewrite only the partitions affected by a batch."""

from collections.abc import Callable, Sequence
from math import isqrt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.ranges import long_array, bucket_index
from tillmark.operators.joins import join_lookup
from tillmark.storage.tables import TableLayout, StoredTable, get_partition_values
from tillmark.storage.workspace import checkpoint

# Takes the union of existing and changed rows and returns one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]

_RANGE_COLUMN = "keys_from"
_MIN_KEY = -(2**63)
_MIN_RANGE_ROWS = 500


def upsert(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine: MergeFunction | None = None,
    **properties: Any
) -> None:
    """Upsert `changes_df`, which must have one row per key, into a table partitioned by one of the keys.

    A changed row replaces the existing row with the same key, unless `combine` is given to merge them. Key
    matching is null-safe. `changes_df` is read several times, so materialize or checkpoint it first.
    """
    if table.layout.partition_by not in keys:
        raise ValueError(
            "the keys must say in which partition a row lies; otherwise use a KeyedTable"
        )
    if table.is_empty():
        table.replace(changes_df, **properties)
        return
    affected_partitions = get_partition_values(changes_df, table.layout.partition_by)
    table.replace_periods(
        _merge_changes(table.read(affected_partitions), changes_df, keys, combine),
        affected_partitions,
        **properties
    )


class KeyedTable:
    """A table with the schema of `template_df` and a unique, non-null integer `key`.

    It is range-partitioned by key, with each partition named after its lower bound, so a merge avoids a
    full scan. A range is split when it exceeds a multiple of the square root of the table's size. This
    keeps both the number and the size of partitions small, regardless of key distribution.
    """

    def __init__(self, template_df: DataFrame, path: str, key: str):
        self.key = key
        self.table = StoredTable(
            template_df.sparkSession, path, TableLayout(_RANGE_COLUMN, (key,))
        )
        self.table.create_if_missing(self._placed(template_df, [_MIN_KEY]).schema)

    def read(self) -> DataFrame:
        return self.table.read().drop(_RANGE_COLUMN)

    def merge(
        self, changes_df: DataFrame, combine: MergeFunction | None = None
    ) -> None:
        """Merge `changes_df` into the table with the same semantics as `upsert`."""
        range_starts = sorted({_MIN_KEY, *map(int, self.table.partitions())})
        affected_partitions = get_partition_values(
            self._placed(changes_df, range_starts), _RANGE_COLUMN
        )
        if affected_partitions:
            merged_df = checkpoint(
                _merge_changes(
                    self.table.read(affected_partitions).drop(_RANGE_COLUMN),
                    changes_df,
                    [self.key],
                    combine,
                )
            )
            self.table.replace_periods(
                self._placed(
                    merged_df,
                    sorted({*range_starts, *self._cuts(merged_df, range_starts)}),
                ),
                affected_partitions,
            )

    def _placed(self, df: DataFrame, range_starts: Sequence[int]) -> DataFrame:
        return df.withColumn(
            _RANGE_COLUMN,
            long_array(range_starts)[bucket_index(F.col(self.key), range_starts)],
        )

    def _cuts(self, df: DataFrame, range_starts: Sequence[int]) -> list[int]:
        """Return split points that divide oversized ranges into partitions of about half the maximum size."""
        bucketed_df = self._placed(df, range_starts)
        row_counts = dict(bucketed_df.groupBy(_RANGE_COLUMN).count().collect())
        max_rows = max(
            _MIN_RANGE_ROWS,
            25 * len(range_starts),
            10 * isqrt(sum(row_counts.values())),
        )
        oversized_ranges = [
            start for start, row_count in row_counts.items() if row_count > max_rows
        ]
        if not oversized_ranges:
            return []
        num_splits = 2 * sum(map(row_counts.get, oversized_ranges)) // max_rows
        quantiles = F.percentile_approx(
            self.key, [i / num_splits for i in range(1, num_splits)], 10 * num_splits
        )
        return (
            bucketed_df.where(F.col(_RANGE_COLUMN).isin(oversized_ranges))
            .agg(quantiles)
            .first()[0]
        )


def _merge_changes(
    existing_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    combine: MergeFunction | None,
) -> DataFrame:
    if combine:
        return combine(existing_df.unionByName(changes_df))
    return join_lookup(
        existing_df, changes_df.select(*keys), keys, "left_anti"
    ).unionByName(changes_df)
