"""Detect duplicate keys in large numbers of small records.

Most signatures in a corpus are unique, and shuffling each as its own row would cost more than
all other steps combined. Instead, a task packs its records into one row of arrays per shard.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.llm.corpus import Corpus
from tillmark.llm.tasks import Batches, chunk_by_size
from tillmark.operators.frames import get_shuffle_partitions

# Approximate number of bytes of source text whose records go into one shard.
_TEXT_PER_SHARD = 16 << 20

# Approximate number of records a task buffers before assigning them to shards.
_RECORDS_PER_BATCH = 1 << 19

# Columnar records: one array per field.
Records = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Sieve:
    """A duplicate-key filter for records with int64 `fields`, one of which is a uniform hash named `key`."""

    fields: tuple[str, ...]
    shards: int

    @classmethod
    def sized_for(cls, corpus: Corpus, *fields: str) -> "Sieve":
        n_bytes = corpus.texts.selectExpr("ifnull(sum(octet_length(text)), 0)").first()[
            0
        ]
        return cls(
            fields,
            max(2 * get_shuffle_partitions(corpus.rows), n_bytes // _TEXT_PER_SHARD),
        )

    @property
    def schema(self) -> str:
        """The DDL schema of packed rows."""
        return ", ".join(
            [
                "shard int",
                "repeated array<boolean>",
                *[f"{name} array<long>" for name in self.fields],
            ]
        )

    def pack(self, records: Iterable[Records]) -> Batches:
        """Assign a task's records to shards and yield them as packed rows.

        A key that repeats within a batch is already a known duplicate. One of its records goes to the key's
        shard to match other batches, and the rest are spread evenly so that hot keys do not cause skew.
        """
        for chunk in chunk_by_size(
            records, lambda batch: len(batch["key"]), _RECORDS_PER_BATCH
        ):
            yield self._deal(_concat_records(chunk))

    def bundle(self, records: Sequence[Records]) -> pa.RecordBatch:
        """Pack records that need no duplicate check into a single row. Missing fields are null."""
        combined = _concat_records(records)
        list_columns = {
            name: pa.array([combined.get(name)], pa.list_(pa.int64()))
            for name in self.fields
        }
        null_columns = {
            "shard": pa.nulls(1, pa.int32()),
            "repeated": pa.nulls(1, pa.list_(pa.bool_())),
        }
        return pa.record_batch(null_columns | list_columns)

    def repeated(self, packed: DataFrame) -> DataFrame:
        """Unpack the records with a duplicate key, one row per record."""
        return self._sifted(packed, keep_repeated=True)

    def unique(self, packed: DataFrame) -> DataFrame:
        """Unpack the records with a unique key, one row per record."""
        return self._sifted(packed, keep_repeated=False)

    def _deal(self, records: Records) -> pa.RecordBatch:
        keys = records["key"]
        is_duplicate, is_extra_copy = _find_duplicate_keys(keys)
        shard_ids = (keys + is_extra_copy * np.arange(len(keys))) % self.shards
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
        offsets = np.append(starts, len(keys)).astype(np.int32)
        columns = {
            "repeated": is_duplicate,
            **{name: records[name] for name in self.fields},
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        return pa.record_batch(
            {"shard": shard_ids[order[starts]].astype(np.int32), **list_columns}
        )

    def _sifted(self, packed: DataFrame, keep_repeated: bool) -> DataFrame:
        def filter_shard(shard: pa.Table) -> pa.Table:
            records = pa.table(
                {
                    name: shard[name].combine_chunks().flatten()
                    for name in ("repeated", *self.fields)
                }
            )
            is_duplicate = (
                records["repeated"].to_numpy()
                | _find_duplicate_keys(records["key"].to_numpy())[0]
            )
            return records.select(self.fields).filter(is_duplicate == keep_repeated)

        # Partition directly by id, because hash partitioning so few shard ids would cause skew.
        partitioned = packed.repartitionById(get_shuffle_partitions(packed), "shard")
        return partitioned.groupBy("shard").applyInArrow(
            filter_shard, ", ".join(f"{name} long" for name in self.fields)
        )


def _concat_records(records: Sequence[Records]) -> Records:
    return {
        name: np.concatenate([batch[name] for batch in records]) for name in records[0]
    }


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of each duplicate key, and all but one occurrence of each."""
    order = np.argsort(keys)
    equals_previous = np.diff(keys[order]) == 0
    is_extra_copy = np.zeros(len(keys), bool)
    is_extra_copy[order[1:][equals_previous]] = True
    is_duplicate = is_extra_copy.copy()
    is_duplicate[order[:-1][equals_previous]] = True
    return is_duplicate, is_extra_copy
