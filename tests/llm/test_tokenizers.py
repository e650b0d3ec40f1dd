"""Compare token counts with the `tokenizers` library, and encodings with tiktoken run on unchunked text."""

import base64
import hashlib
import random
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.helpers import executed_plan, rows
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tillmark.llm import jobs
from tillmark.llm.byte_bpe import SPLIT_PATTERN, Codec, decode_tokens, encode_texts
from tillmark.llm.tasks import read_tokenizer_file
from tillmark.llm.token_counts import CompiledTokenizer, count_tokens
from tillmark.llm.transducers import TokenCounter
from tillmark.operators.frames import create_local_df

FRAGMENTS = [
    *" \n\t\u00a0\x1c\x85\0'stmdrvelA1٣!é水😀\u0301",
    "the",
    "ing",
    "  ",
    "====",
    "<|endoftext|>",
    "<|endof",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a<|endoftext|> b",
    generate_text(1, 100_000),
    "x" * 30_000,
    " " * 30_000 + "y",
    "twice",
    "twice",
]
EDGE_CASE_IDS = [None, 1, 2, 3, 4, 5, 6, 7, 7]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(jobs.COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(read_tokenizer_file(jobs.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_encode():
    entries = map(bytes.split, read_tokenizer_file(jobs.ENCODING_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return Codec(read_tokenizer_file(jobs.ENCODING_RANKS))


def test_transducer_counts_match_library_for_all_short_texts(compiled, library_count):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'srel1!", repeat=length)
    ]
    assert compiled.count([text.encode() for text in texts]).tolist() == list(
        map(library_count, texts)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_transducer_counts_match_library_for_arbitrary_texts(
    compiled, library_count, texts
):
    assert compiled.count([text.encode() for text in texts]).tolist() == list(
        map(library_count, texts)
    )


def test_token_counter_is_correct_after_transition_cache_eviction():
    merges = [
        ("a", "a"),
        ("a", "b"),
        ("b", "a"),
        ("aa", "aa"),
        ("ab", "ab"),
        ("aa", "a"),
        ("b", "b"),
        ("ab", "a"),
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", *map("".join, merges)])
    }
    rng = random.Random(1)
    model = models.BPE(vocabulary, merges)
    pieces = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(500)]
    counter = TokenCounter(
        [(left.encode(), right.encode()) for left, right in merges], max_transitions=5
    )
    counts = counter.count(
        np.frombuffer("".join(pieces).encode(), np.uint8),
        np.cumsum([0, *map(len, pieces)]),
    )
    assert counts.tolist() == [len(model.tokenize(piece)) for piece in pieces]


def test_token_counts_job_matches_library(spark, sample, library_count):
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in load_sample_texts(sample).items()
    ]
    assert rows(jobs.token_counts(spark, sample)) == sorted(
        (*row, row[2] > 1024) for row in expected_counts
    )


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark, library_count):
    tokenizer = read_tokenizer_file(jobs.COUNTING_TOKENIZER)
    result = count_tokens(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS), "n_tokens"
        ),
        tokenizer,
    )
    assert rows(result, "doc_id", "n_tokens") == list(
        zip(EDGE_CASE_IDS, map(library_count, EDGE_CASE_TEXTS))
    )
    assert_columns_preserved(result)
    assert rows(count_tokens(documents(spark, []), tokenizer), "n_tokens") == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), read_tokenizer_file("word_bpe_49k.json"))


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), st.integers(1, 12)
)
def test_chunking_does_not_change_token_ids(codec, library_encode, text, chunk_chars):
    token_ids = codec.encode(text.encode(), chunk_chars)
    assert token_ids.tolist() == library_encode(text)
    assert codec.decode(token_ids) == text.encode()


def test_round_trips_millions_of_consecutive_spaces(codec):
    text = b" " * 2_000_000 + b"x"
    assert codec.decode(codec.encode(text)) == text


def test_encoding_job_encodes_each_text_once_without_shuffle(
    spark, sample, library_encode
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_encodings = [
        (doc_id, library_encode(text), text)
        for doc_id, text in load_sample_texts(sample).items()
    ]
    result = jobs.encoding_round_trip(spark, sample)
    assert rows(result) == sorted(
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, ids, text in expected_encodings
    )
    plan = executed_plan(result)
    assert plan.count("apply(") == 2 and "Exchange" not in plan


def test_encode_and_decode_handle_edge_case_rows_and_empty_input(spark, library_encode):
    ranks = read_tokenizer_file(jobs.ENCODING_RANKS)
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, EDGE_CASE_IDS), "token_ids", "decoded"
    )
    result = decode_tokens(encode_texts(docs_df, ranks), ranks)
    assert rows(result, "doc_id", "token_ids", "decoded") == [
        (doc_id, library_encode(text or ""), (text or "").encode())
        for doc_id, text in zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS)
    ]
    assert_columns_preserved(result)
    assert (
        rows(decode_tokens(encode_texts(documents(spark, []), ranks), ranks), "decoded")
        == []
    )


def test_token_ids_split_mid_character_decode_to_raw_bytes(spark, library_encode):
    first_id, *remaining_ids = library_encode("\U00013000")
    token_ids_df = create_local_df(
        spark,
        enumerate([None, [first_id, None], remaining_ids]),
        "part int, token_ids array<int>",
    )
    decoded = rows(
        decode_tokens(token_ids_df, read_tokenizer_file(jobs.ENCODING_RANKS)),
        "part",
        "decoded",
    )
    null_result, prefix, suffix = (content for _, content in decoded)
    assert (
        null_result is None
        and prefix
        and suffix
        and prefix + suffix == "\U00013000".encode()
    )
