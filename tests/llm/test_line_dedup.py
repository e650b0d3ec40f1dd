import random
from string import ascii_lowercase

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_as_dict, rows, measure_row_metrics
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm.edit_distance import (
    BIGRAMS_PER_EDIT,
    bigram_parity_sketch,
    within_edit_distance,
)
from tillmark.llm.line_dedup import remove_repeated_lines
from tillmark.operators.frames import create_local_df


def brute_force_line_dedup(texts, max_edits, min_chars):
    """Remove duplicate and near-duplicate lines using all-pairs edit distance. Assumes ASCII text."""
    lines = [line for text in texts for line in text.split("\n")]
    duplicates = duckdb.execute(
        """WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS place)
           SELECT b.place FROM lines a, lines b
           WHERE a.place < b.place AND trim(b.line) <> '' AND (a.line = b.line
               OR least(length(a.line), length(b.line)) >= $2 AND levenshtein(a.line, b.line) <= $3)""",
        [lines, min_chars, max_edits],
    )
    duplicate_indices = {index for (index,) in duplicates.fetchall()}
    line_indices = iter(range(len(lines)))
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if next(line_indices) not in duplicate_indices
        )
        for text in texts
    ]


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_bit_parallel_check_and_sketch_are_consistent_with_levenshtein(
    spark, max_edits
):
    rng = random.Random(max_edits)
    left_texts = [
        "".join(rng.choices("abé😀", k=rng.randint(0, 14))) for _ in range(3000)
    ]
    pairs = [
        (left, "".join(apply_random_edits(rng, left, rng.randint(0, 6), "abé😀")))
        for left in left_texts
    ]
    left = F.col("one")
    right = F.col("other")
    distance = F.levenshtein("one", "other")
    is_mismatch = (
        within_edit_distance(left, right, max_edits) != (distance <= max_edits)
    ) | (
        F.bit_count(bigram_parity_sketch(left).bitwiseXOR(bigram_parity_sketch(right)))
        > BIGRAMS_PER_EDIT * distance
    )
    assert (
        rows(
            create_local_df(spark, pairs, "one string, other string").where(
                ~is_mismatch.eqNullSafe(False)
            )
        )
        == []
    )


@pytest.mark.parametrize(("max_edits", "block_lines"), [(1, 256), (2, 4), (3, 16)])
def test_line_dedup_matches_brute_force(spark, as_if_large, max_edits, block_lines):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abc ", k=length))
        for length in (3, 15, 17, 23, 24, 31, 40, 64, 90)
    ]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5), "abc")
        )
        for _ in range(600)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = remove_repeated_lines(documents(spark, texts), max_edits, 16, block_lines)
    assert collect_as_dict(result, "doc_id", "text") == dict(
        enumerate(brute_force_line_dedup(texts, max_edits, 16))
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 20_000)
    footer = "Alle Rechte vorbehalten, München 2031"
    similar_footer = footer.replace("ü", "u").replace("31", "32")
    repeated_text = "\n".join(["again"] * 20_000)
    texts = [
        f"{footer}\n\nok\nok",
        f" \n{similar_footer}\nok!\n",
        None,
        "",
        long_text,
        f"x{long_text}y",
        repeated_text,
        "z",
        "z",
        "ok\nok",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 6, 7, 8, 8, None]), "n_lines"
    )
    result = remove_repeated_lines(docs)
    assert rows(result, "doc_id", "text", "n_lines", "removed_lines", "n_near") == [
        (None, "ok\nok", 2, [], 0),
        (1, f"{footer}\n\nok", 4, [3], 0),
        (2, " \nok!\n", 4, [1], 1),
        (3, "", 1, [], 0),
        (4, "", 1, [], 0),
        (5, long_text, 1, [], 0),
        (6, "", 1, [0], 1),
        (7, "again", 20_000, list(range(1, 20_000)), 0),
        (8, "z", 1, [], 0),
    ]
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(documents(spark, [])), "n_lines") == []


def test_shuffle_scales_linearly_with_templated_lines(spark):
    def count_shuffled_rows(count):
        rng = random.Random(count)
        prefix = "This page was put together from our archive for the visitor "
        lines = [
            prefix + "".join(rng.choices(ascii_lowercase, k=24)) for _ in range(count)
        ]
        docs = documents(spark, [*lines, lines[0] + "!"])
        near_duplicate_ids = []
        metrics = measure_row_metrics(
            spark,
            lambda: near_duplicate_ids.extend(
                rows(remove_repeated_lines(docs).where("n_near > 0"), "doc_id")
            ),
        )
        assert near_duplicate_ids == [(count,)]
        return metrics.shuffled

    assert count_shuffled_rows(8000) < 5 * count_shuffled_rows(2000)


def test_deduplicates_lines_differing_by_counter_without_comparing_all_blocks(spark):
    docs = documents(
        spark, [f"entry {i:04d} of the log of this machine" for i in range(10_000)]
    )
    retained_ids = []
    metrics = measure_row_metrics(
        spark,
        lambda: retained_ids.extend(
            rows(remove_repeated_lines(docs).where("text <> ''"), "doc_id")
        ),
    )
    assert retained_ids == [(0,)] and metrics.shuffled < 50 * 10_000
