"""Count tokens without materializing them, using a tokenizer compiled into finite-state transducers."""

import json
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillmark.llm.corpus import text_bytes
from tillmark.llm.splitting import split_at_safe_boundaries
from tillmark.llm.tasks import TEXT_BATCH_BYTES, chunk_by_size, make_text_udf
from tillmark.llm.transducers import Splitter, TokenCounter

# A byte-level vocabulary maps these bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_CHUNK_CHARS = 1 << 18


def count_tokens(docs: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """Add `n_tokens`, the `tokenizers` library's token count for the full text, with no special tokens added.

    `tokenizer_json` is the contents of a byte-level BPE tokenizer file. A special token in the text
    counts as one token. Null and empty texts have zero tokens. Long texts are processed in chunks, in
    linear time regardless of content. All rows are preserved, including duplicates and null ids. Empty
    input gives empty output, and an existing `n_tokens` column is overwritten. No shuffle is needed.
    """
    _require_byte_level_bpe(json.loads(tokenizer_json))
    count_udf = make_text_udf(
        lambda texts: _get_compiled_tokenizer(tokenizer_json).count(texts), "long"
    )
    return docs.withColumn("n_tokens", count_udf(text_bytes()))


class CompiledTokenizer:
    """The pre-tokenizer and token counter compiled from a tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        unicode_to_byte = {
            0x100 + index: byte
            for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            tuple(token.translate(unicode_to_byte).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        self._counter = TokenCounter(merges)
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._splitter = Splitter(
            lambda text: len(pre_tokenizer.pre_tokenize_str(text)) == 1
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's token count: its special tokens plus the tokens in the segments between them."""
        segments_by_text = [
            self._special.split(text.decode(errors="replace")) for text in texts
        ]
        totals = np.array(
            [len(segments) - 1 for segments in segments_by_text], np.int64
        )
        indexed_chunks = (
            (text_index, chunk)
            for text_index, segments in enumerate(segments_by_text)
            for segment in segments
            for chunk in split_at_safe_boundaries(segment, _CHUNK_CHARS)
        )
        for batch in chunk_by_size(
            indexed_chunks,
            lambda item: len(item[1]) + 1,
            TEXT_BATCH_BYTES + _CHUNK_CHARS,
        ):
            text_indices, chunks = zip(*batch)
            np.add.at(totals, list(text_indices), self._count_together(chunks))
        return totals

    def _count_together(self, chunks: Sequence[str]) -> np.ndarray:
        """Count tokens per chunk in one concatenated text, ending each chunk with a NUL that is its own piece and token."""
        joined = "\0".join([*chunks, ""])
        ends = np.cumsum([len(chunk) + 1 for chunk in chunks]) - 1
        starts = self._splitter.piece_starts(joined, ends)

        encoded = np.frombuffer(joined.encode(), np.uint8)
        offsets = np.append(
            np.flatnonzero(encoded & 0xC0 != 0x80)[starts], len(encoded)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
        # The counter resets for each piece, so duplicate pieces only need to be counted once.
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        _, dictionary_offsets, dictionary_data = pieces.dictionary.buffers()
        dictionary_offsets = np.frombuffer(
            dictionary_offsets, np.int64, len(pieces.dictionary) + 1
        )
        counts = self._counter.count(
            np.frombuffer(dictionary_data, np.uint8), dictionary_offsets
        )
        cumulative_counts = np.cumsum(counts[pieces.indices.to_numpy()])
        return np.diff(cumulative_counts[np.searchsorted(starts, ends)], prepend=0) - 1


@lru_cache(maxsize=1)
def _get_compiled_tokenizer(tokenizer_json: bytes) -> CompiledTokenizer:
    """Return the compiled tokenizer, cached per Python worker so that its transitions are reused across tasks."""
    return CompiledTokenizer(tokenizer_json)


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only a plain byte-level BPE with the standard split pattern can be compiled"
        )
