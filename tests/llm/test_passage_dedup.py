import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tillmark.llm.jobs import repeated_passages
from tillmark.llm.passage_dedup import remove_repeated_passages
from tillmark.llm.prefix_free import PrefixFreeParser


def brute_force_passage_dedup(texts, length):
    """Yield the removed spans and the retained byte segments for each text."""
    encoded = [text.encode() for text in texts]
    window_hashes = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(encoded, window_hashes):
        mask = bytearray(b"k" * len(text))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            mask[start : start + length] = b"r" * length
        retained_segments = [
            text[slice(*match.span())] for match in re.finditer(b"k+", mask)
        ]
        yield [match.span() for match in re.finditer(b"r+", mask)], retained_segments


def generate_repetitive_texts(seed, length):
    rng = random.Random(seed)
    base_texts = ["".join(rng.choices("ab\0é水", k=3 * length)) for _ in range(3)] + [
        "ab" * length,
        "a" * 3 * length,
    ]
    variants = [
        "".join(
            apply_random_edits(rng, rng.choice(base_texts), rng.randint(0, 5), "abc😀")
        )
        for _ in range(120)
    ]
    return [
        text[rng.randint(0, length) :] + rng.choice(["", rng.choice(variants)])
        for text in variants
    ]


@pytest.mark.parametrize("length", [2, 7, 30, 400])
def test_prefix_free_parser_sorts_windows_lexicographically(length):
    parser, excerpts = PrefixFreeParser(length), []
    for text in (
        doc.encode()
        for doc in generate_repetitive_texts(length, length)[:25]
        if len(doc) >= length
    ):
        triggers = parser.triggers(text)
        assert np.diff(triggers, prepend=-1).max() <= parser.max_gap
        runs = (
            text[first : last + length]
            for first, last in zip([0, *triggers + 1], triggers)
        )
        excerpts += [run for run in runs if len(run) >= length]
    windows = [
        excerpt[start : start + length]
        for excerpt in excerpts
        for start in range(len(excerpt) - length + 1)
    ]
    order, equals_previous = parser.sort_windows(excerpts)
    sorted_windows = [windows[index] for index in order]
    assert sorted_windows == sorted(windows)
    assert equals_previous.tolist() == [
        window == previous
        for window, previous in zip(sorted_windows, [None, *sorted_windows])
    ]


@pytest.mark.parametrize(("length", "part_runs"), [(12, 512), (40, 2), (400, 4)])
def test_passage_dedup_matches_brute_force(spark, as_if_large, length, part_runs):
    texts = generate_repetitive_texts(length, length)
    result = remove_repeated_passages(documents(spark, texts), length, part_runs)
    assert rows(result, "doc_id", "removed_spans", "kept_bytes", "text") == [
        (
            doc_id,
            spans,
            b"".join(segments),
            "".join(segment.decode(errors="ignore") for segment in segments),
        )
        for doc_id, (spans, segments) in enumerate(
            brute_force_passage_dedup(texts, length)
        )
    ]


def test_job_matches_brute_force(spark, sample):
    texts = load_sample_texts(sample)
    assert rows(repeated_passages(spark, sample)) == sorted(
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(b"".join(segments)).hexdigest(),
        )
        for (doc_id, text), (spans, segments) in zip(
            texts.items(), brute_force_passage_dedup(texts.values(), 400)
        )
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    unique_text = generate_text(2, 100)
    num_bytes = len(long_text.encode())
    texts = [
        None,
        "",
        "b" * 400,
        "c" * 401,
        "d" * 300_000,
        f"<{long_text}>",
        f"[{long_text}]",
        unique_text,
        unique_text,
        long_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 6, 7, 8, 8, None]), "n_bytes"
    )
    result = remove_repeated_passages(docs)
    assert rows(result, "doc_id", "text", "n_bytes", "removed_spans") == [
        (None, long_text, num_bytes, []),
        (1, "", 0, []),
        (2, "", 0, []),
        (3, "b" * 400, 400, []),
        (4, "", 401, [(0, 401)]),
        (5, "", 300_000, [(0, 300_000)]),
        (6, "<>", num_bytes + 2, [(1, num_bytes + 1)]),
        (7, "[]", num_bytes + 2, [(1, num_bytes + 1)]),
        (8, unique_text, len(unique_text.encode()), []),
    ]
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(documents(spark, [])), "n_bytes") == []
