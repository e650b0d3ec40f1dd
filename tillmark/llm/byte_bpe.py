"""Encode text to byte-level BPE token ids and decode ids to bytes, using tiktoken and a rank file."""

import base64
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.corpus import text_bytes
from tillmark.llm.splitting import split_at_safe_boundaries
from tillmark.llm.tasks import make_array_udf, make_text_udf

# Pre-tokenization pattern for the rank files: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 8192


def encode_texts(
    docs: DataFrame, rank_file: bytes, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add `token_ids`, the encoding of the full text. Special token strings are encoded as ordinary text.

    `rank_file` is the content of a `.tiktoken` file. Long texts are encoded in chunks of about `chunk_chars`
    characters, split at boundaries that do not affect the ids. Null or empty text produces an empty array.
    Every row is returned, including duplicates and rows with a null id. Empty input stays empty, and
    an existing `token_ids` column is replaced. No shuffle is required.
    """
    encode_udf = make_text_udf(
        lambda texts: [
            _get_codec(rank_file).encode(text, chunk_chars) for text in texts
        ],
        "array<int>",
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()(text_bytes()))


def decode_tokens(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The output is raw bytes because a slice of ids may end inside a multi-byte character. A null array
    produces null, null ids are skipped, and an out-of-vocabulary id raises an error. Rows and columns
    are handled as in `encode_texts`.
    """
    decode_udf = make_array_udf(lambda ids: _get_codec(rank_file).decode(ids), "binary")
    return docs.withColumn("decoded", decode_udf(F.col("token_ids")))


class Codec:
    """BPE encoder and decoder for a rank file, in which each line holds a Base64-encoded token and its rank."""

    def __init__(self, rank_file: bytes):
        entries = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: bytes, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        chunks = split_at_safe_boundaries(text.decode(errors="replace"), chunk_chars)
        return np.concatenate(
            [
                np.array(self._encode_part(chunk, chunk_chars), np.int32)
                for chunk in chunks
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        return self._splitting.decode_bytes(ids.tolist())

    def _encode_part(self, chunk: str, chunk_chars: int) -> list[int]:
        if len(chunk) <= 2 * chunk_chars:
            return self._splitting.encode_ordinary(chunk)
        # A very long run of characters overflows the stack in tiktoken's regex engine, so pre-tokenize here.
        pieces = regex.findall(SPLIT_PATTERN, chunk)
        return [
            token for piece in pieces for token in self._unsplit.encode_ordinary(piece)
        ]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Return the codec for `rank_file`, cached per Python worker."""
    return Codec(rank_file)
