import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_results, rows, run_sql
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm.exact_dedup import hash_128, mark_exact_duplicates
from tillmark.llm.jobs import exact_copies
from tillmark.statements import render_statement


def test_job_matches_reference_sql(spark, sample):
    assert_same_results(
        exact_copies(spark, sample), run_sql(render_statement("exact_copies"), sample)
    )


@pytest.mark.parametrize(
    "content_hash", [hash_128, lambda text: F.lit(b"same")], ids=["md5", "all collide"]
)
def test_groups_edge_case_rows_by_content_regardless_of_hash_collisions(
    spark, as_if_large, content_hash
):
    long_text = generate_text(1, 100_000)
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a b ",
        "A b",
        "a\u00a0b",
        None,
        "",
        long_text,
        long_text,
        "x",
        "y",
        "y",
        "a b",
    ]
    docs = documents(spark, texts, [5, 3, 6, 7, 8, 9, 10, 11, 12, 13, 13, 13, None])
    result = mark_exact_duplicates(with_conflicting_columns(docs, "kept"), content_hash)
    assert rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (3, 3, 2, True),
        (5, 3, 2, False),
        *[(doc_id, doc_id, 1, True) for doc_id in (6, 7, 8)],
        (9, 9, 2, True),
        (10, 9, 2, False),
        (11, 11, 2, True),
        (12, 11, 2, False),
        (13, 13, 1, True),
    ]
    assert rows(result.where("doc_id = 13"), "text") == [("y",)]
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert rows(mark_exact_duplicates(documents(spark, [])), "keep_id") == []
