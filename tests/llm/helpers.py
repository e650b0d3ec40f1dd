"""Helpers for building small synthetic corpora and the edge-case inputs that every operator must handle."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.frames import create_local_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zü", "水"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "hash",
    "line",
    "first",
    "label",
    "copies",
    "others",
    "chosen",
    "carried",
    "_salt",
    "a.b",
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return create_local_df(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    assert {row[name] for row in result.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(random.Random(seed), num_words))


def apply_random_edits(
    rng: random.Random, items: Sequence[str], num_edits: int, choices: Sequence[str]
) -> list[str]:
    """Return a copy of `items` with `num_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randint(0, len(items))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_deleted] = rng.choices(choices, k=num_inserted)
    return items


def load_sample_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}
