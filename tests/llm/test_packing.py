import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.helpers import collect_as_dict, rows
from tests.llm.helpers import with_conflicting_columns
from tillmark.llm.jobs import packed_batches, token_counts
from tillmark.llm.packing import compute_bucket_bounds, pack_batches
from tillmark.operators.frames import create_local_df


def counted(spark, doc_token_counts):
    return create_local_df(spark, doc_token_counts, "doc_id long, n_tokens long")


def padded_size(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


def test_bucket_bounds_minimize_padding():
    rng = random.Random(1)
    for _ in range(200):
        histogram = {
            length: rng.randint(1, 50)
            for length in rng.sample(range(1, 60), rng.randint(1, 9))
        }
        *shorter_lengths, max_length = sorted(histogram)
        num_buckets = rng.randint(1, 5)
        candidates = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        bounds = compute_bucket_bounds(histogram, num_buckets)
        assert len(bounds) <= num_buckets
        assert padded_size(histogram, bounds) == min(
            padded_size(histogram, (*candidate, max_length)) for candidate in candidates
        )


def test_batches_are_full_and_within_budget_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(2)
    docs = counted(
        spark,
        [(doc_id, rng.choice([7, rng.randint(1, 250)])) for doc_id in range(3000)],
    )
    packed = rows(pack_batches(docs, max_length=100, buckets=4, token_budget=1000))
    assert packed == rows(
        pack_batches(docs.repartition(5), max_length=100, buckets=4, token_budget=1000)
    )

    bounds = compute_bucket_bounds(Counter(row[2] for row in packed), 4)
    batches = defaultdict(list)
    for _, _, n_tokens, bucket, padded_length, batch_id, slot in packed:
        assert (
            padded_length
            == bounds[bucket]
            == min(bound for bound in bounds if bound >= n_tokens)
        )
        batches[batch_id, padded_length].append(slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 1000
        assert len(slots) == 1000 // length or (batch_id + 1, length) not in batches


def test_job_packs_all_tokens(spark, sample):
    totals = packed_batches(spark, sample).groupBy("doc_id").sum("n_tokens")
    assert collect_as_dict(totals, "doc_id", "sum(n_tokens)") == collect_as_dict(
        token_counts(spark, sample), "doc_id", "n_tokens"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = counted(
        spark, [(None, 3), (1, None), (2, 0), (3, -5), (4, 10), (5, 23), (6, 3), (6, 3)]
    )
    result = pack_batches(
        with_conflicting_columns(docs, "bucket", "total"),
        max_length=10,
        token_budget=20,
    )
    assert rows(result, "doc_id", "token_start", "n_tokens", "padded_length") == [
        (None, 0, 3, 3),
        *[(doc_id, 0, 0, None) for doc_id in (1, 2, 3)],
        *[
            (4, 0, 10, 10),
            (5, 0, 10, 10),
            (5, 10, 10, 10),
            (5, 20, 3, 3),
            (6, 0, 3, 3),
            (6, 0, 3, 3),
        ],
    ]
    expected_slots = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (2, 0)]
    assert rows(result.where("n_tokens > 0"), "batch_id", "slot") == expected_slots
    assert rows(pack_batches(counted(spark, [])), "batch_id") == []
