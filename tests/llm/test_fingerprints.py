import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import collect_as_dict, rows
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tillmark.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    fingerprint_similarity,
)
from tillmark.llm.hashing import MULTIPLIER, code_points, ngram_hashes, mix_bits
from tillmark.llm.jobs import document_fingerprints

HIGH_PRECISION_MINHASH = OrderMinHash(entries=1024)


def estimate_similarity(left, right):
    return np.mean(
        HIGH_PRECISION_MINHASH.fingerprint(left.encode())
        == HIGH_PRECISION_MINHASH.fingerprint(right.encode())
    )


def test_fingerprint_matches_full_sort_of_occurrence_indexed_kmers():
    minhash = OrderMinHash(kmer_chars=3, picks=3, entries=16)
    text = generate_text(1, 1500)
    kmer_counts = Counter()
    kmers = ngram_hashes(code_points(text), 3)
    occurrence_indices = []
    for kmer in kmers.tolist():
        occurrence_indices.append(kmer_counts[kmer])
        kmer_counts[kmer] += 1
    elements = mix_bits(kmers + np.array(occurrence_indices, np.uint64)).astype(
        np.uint32
    )
    first, second, third = kmers[
        np.sort(np.argsort(minhash.multipliers * elements)[:, :3])
    ].T
    expected = mix_bits((first * MULTIPLIER + second) * MULTIPLIER + third).astype(
        np.int32
    )
    assert minhash.fingerprint(text.encode()).tolist() == expected.tolist()


def test_similarity_decreases_with_edit_count():
    rng = random.Random(1)
    text = generate_text(1, 500)
    similarities = [
        estimate_similarity(text, "".join(apply_random_edits(rng, text, edits, "xyz")))
        for edits in (0, 10, 50, 200)
    ]
    assert similarities[0] == 1 and similarities == sorted(
        set(similarities), reverse=True
    )
    assert estimate_similarity(text, generate_text(2, 500)) < 0.02 < similarities[-1]


def test_similarity_is_sensitive_to_kmer_order_and_frequency():
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    assert 0.4 < estimate_similarity(first + second, second + first) < 0.6
    assert 0.15 < estimate_similarity(first, first + first) < 0.35


def test_job_assigns_same_fingerprint_to_identical_texts(spark, sample):
    texts = load_sample_texts(sample)
    fingerprints = collect_as_dict(
        document_fingerprints(spark, sample), "doc_id", "fingerprint"
    )
    assert (
        len({(texts[doc_id], fingerprints[doc_id]) for doc_id in texts})
        == len(set(texts.values()))
        < len(texts)
    )
    assert (
        fingerprints[0]
        == OrderMinHash().fingerprint(texts[0].encode()).astype(">i4").tobytes().hex()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [
        None,
        "",
        "a",
        "b",
        "c" * 100_000,
        generate_text(1, 100_000),
        "twice",
        "twice",
    ]
    ids = [None, 1, 2, 3, 4, 5, 6, 6]
    result = add_fingerprints(
        with_conflicting_columns(documents(spark, texts, ids), "fingerprint")
    )
    fingerprints = [
        tuple(fingerprint) for _, fingerprint in rows(result, "doc_id", "fingerprint")
    ]
    assert (
        fingerprints[0] == fingerprints[1] == (0,) * 64
        and fingerprints[6] == fingerprints[7]
        and len(set(fingerprints)) == 6
    )
    assert (
        rows(
            result.select(
                fingerprint_similarity("fingerprint", F.lit([0] * 64)).alias("near")
            )
        )
        == [(0.0,)] * 6 + [(1.0,)] * 2
    )
    assert_columns_preserved(result)
    assert rows(add_fingerprints(documents(spark, [])), "fingerprint") == []
