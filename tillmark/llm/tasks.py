"""Run NumPy and tokenizer code inside Spark tasks, on batches of bounded size."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tillmark
from tillmark.llm.corpus import text_bytes
from tillmark.storage.journal import HadoopFolder
from tillmark.storage.workspace import new_folder

TEXT_BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

# A batch of document ids and their UTF-8 texts.
TextBatch = tuple[np.ndarray, list[bytes]]


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from `folder` (default: TOKENIZER_DIR). Tasks receive its contents, not its path."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def make_text_udf(
    func: Callable[[list[bytes]], Sequence[Any]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each UTF-8 text to a value. `func` receives one batch of texts at a time."""
    configure_python_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[row_slice].to_pylist()), arrow_type)
                for row_slice in _slice_text_batch(texts)
            ]
        )

    return F.arrow_udf(apply, return_type)


def make_array_udf(
    func: Callable[[np.ndarray], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each numeric array to a value. Null arrays map to null."""
    configure_python_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(array.values.drop_null().to_numpy()) if array.is_valid else None
                for array in arrays
            ],
            arrow_type,
        )

    return F.arrow_udf(apply, return_type)


def map_texts(
    texts: DataFrame, func: Callable[[Iterator[TextBatch]], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of document batches. Document ids must be unique."""
    configure_python_workers(texts.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        slices = (
            (batch, row_slice)
            for batch in batches
            for row_slice in _slice_text_batch(batch["text"])
        )
        return func(
            (
                batch["doc_id"][row_slice].to_numpy(),
                batch["text"][row_slice].to_pylist(),
            )
            for batch, row_slice in slices
        )

    # Sort for determinism, so that a task retried after executor loss produces identical rows.
    return (
        texts.select("doc_id", text_bytes().alias("text"))
        .sortWithinPartitions("doc_id")
        .mapInArrow(process_partition, schema)
    )


def map_groups(
    df: DataFrame, func: Callable[[Iterable[list[tuple]]], Batches], schema: str
) -> DataFrame:
    """Group by the first column and apply `func` to each partition's iterator of groups, each a list of rows.

    Intended for large numbers of bounded-size groups, where `applyInArrow` would incur one call per group.
    """
    configure_python_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return func(list(group) for _, group in groupby(rows, itemgetter(0)))

    key = df.columns[0]
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def chunk_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items whose total size reaches `target_size`. The last chunk may be smaller."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets it."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * TEXT_BATCH_BYTES)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Distribute this package as a zip file so that executors can import it without installing it."""
    package_dir = Path(tillmark.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = HadoopFolder(spark, new_folder(spark, "library"))
    folder.publish("tillmark-library.zip", archive.getvalue())
    context.addPyFile(f"{folder.address()}/tillmark-library.zip")


def _slice_text_batch(texts: pa.Array) -> list[slice]:
    """Split a batch into slices of at most TEXT_BATCH_BYTES plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // TEXT_BATCH_BYTES
    split_points = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(texts)])
    ]
