import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_results, rows, measure_row_metrics, run_sql
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words,
)
from tillmark.llm.jaccard_join import group_similar_documents
from tillmark.llm.jobs import similar_document_groups
from tillmark.llm.partenum import PartEnum
from tillmark.statements import render_statement


def brute_force_jaccard_groups(texts, width, percent):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= percent * len(shingles[left] | shingles[right]):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return list(zip(range(len(texts)), map(len, shingles), groups))


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_shared_signatures_exceed_spare_counts_at_similarity_threshold(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(1, percent)
    for union_size in [*range(1, 400), *range(1, 400)]:
        elements = rng.integers(0, 1 << 64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        num_left_only = rng.choice([0, rng.integers(0, num_differences + 1)])
        pair = (
            elements[: union_size - num_differences + num_left_only],
            elements[num_left_only:],
        )
        band_number = scheme.bands(max(map(len, pair)))[0].number
        spare_counts = [
            next(
                band.spare
                for band in scheme.bands(len(subset))
                if band.number == band_number
            )
            for subset in pair
        ]
        shared_signatures = np.intersect1d(*map(scheme.signatures, pair))
        assert np.count_nonzero((shared_signatures < 0) == band_number % 2) > max(
            spare_counts
        )


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(3, 90, 512), (5, 80, 2), (1, 85, 4)]
)
def test_groups_match_brute_force(spark, as_if_large, width, percent, block_sets):
    rng = random.Random(percent)
    variants = [words(rng, count) for count in (2, 9, 40, 120, 300)]
    passage = words(rng, 60)
    for _ in range(250):
        variants.append(
            apply_random_edits(
                rng, rng.choice(variants), rng.choice([0, 1, 2, 3, 6]), passage
            )
        )
    texts = [
        " ".join(tokens)
        for tokens in variants
        + [passage + words(rng, rng.randint(1, 12)) for _ in range(50)]
    ]
    rng.shuffle(texts)
    result = group_similar_documents(
        documents(spark, texts), width, percent, block_sets
    )
    assert rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_groups(texts, width, percent)


def test_job_matches_reference_sql(spark, sample):
    assert_same_results(
        similar_document_groups(spark, sample),
        run_sql(render_statement("similar_document_groups"), sample),
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = generate_text(1, 100_000)
    threshold_pair = ["a b c d e f g h i", "a b c d e f g h"]
    texts = [
        None,
        "",
        " \n",
        "One\tTwo",
        "one two",
        "É",
        "é",
        *threshold_pair,
        long_text,
        f"{long_text} more",
        "z",
        "z",
        "one two",
    ]
    docs = documents(spark, texts, [*range(1, 13), 12, None])
    result = group_similar_documents(with_conflicting_columns(docs, "component_id"))
    assert rows(result, "doc_id", "n_shingles", "component_id") == [
        (None, None, None),
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 5, 8), (9, 4, 8)],
        *[(10, 99_996, 10), (11, 99_997, 10), (12, 1, 12)],
    ]
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert rows(group_similar_documents(documents(spark, [])), "component_id") == []


def test_shuffle_scales_linearly_with_near_duplicate_and_templated_documents(spark):
    def count_shuffled_rows(count):
        near_duplicates = [f"{generate_text(1, 60)} {i}" for i in range(count)]
        templated_texts = [
            generate_text(2, 60) + f" {i} is its id and {i} is all"
            for i in range(count)
        ]
        docs = documents(spark, near_duplicates + templated_texts)
        component_ids = []
        metrics = measure_row_metrics(
            spark,
            lambda: component_ids.extend(
                rows(group_similar_documents(docs, 5, 80, 16), "component_id")
            ),
        )
        assert component_ids == [(0,)] * count + [
            (doc_id,) for doc_id in range(count, 2 * count)
        ]
        return metrics.shuffled

    assert count_shuffled_rows(2000) < 5 * count_shuffled_rows(500)
