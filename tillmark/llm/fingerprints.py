"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence number to capture
repetition, and keeps the smallest few k-mers under each hash function in text order to capture reordering.
The fraction of matching entries in two fingerprints therefore decreases as the texts' edit distance grows.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.corpus import text_bytes
from tillmark.llm.hashing import MULTIPLIER, code_points, ngram_hashes, mix_bits
from tillmark.llm.tasks import make_text_udf

# Hash k-mers in batches of this size so that the hash matrix fits in the CPU cache.
_KMERS_PER_BATCH = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `entries` values, each the hash of `picks` k-mers of `kmer_chars` characters."""

    kmer_chars: int = 8
    picks: int = 2
    entries: int = 64

    def fingerprint(self, text: bytes) -> np.ndarray:
        kmers = ngram_hashes(
            code_points(text.decode(errors="replace")), self.kmer_chars
        )
        tuple_hashes = np.zeros(self.entries, np.uint64)
        if len(kmers):
            for selected_kmers in kmers[
                np.sort(self._least(hash_kmer_occurrences(kmers)), axis=1)
            ].T:
                tuple_hashes = tuple_hashes * MULTIPLIER + selected_kmers
        return mix_bits(tuple_hashes).astype(np.int32)

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per entry, each defining a permutation of the 32-bit hash space."""
        return (
            mix_bits(np.arange(1, self.entries + 1, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the smallest hashes under each permutation."""
        offsets = range(0, len(hashes), _KMERS_PER_BATCH)
        candidates = np.hstack(
            [
                i + self._pick(self.multipliers * hashes[i : i + _KMERS_PER_BATCH])
                for i in offsets
            ]
        )
        return np.take_along_axis(
            candidates, self._pick(self.multipliers * hashes[candidates]), axis=1
        )

    def _pick(self, hashes: np.ndarray) -> np.ndarray:
        min_indices = np.empty(
            (self.entries, min(self.picks, hashes.shape[1])), np.intp
        )
        for column in min_indices.T:
            column[:] = hashes.argmin(axis=1)
            hashes[np.arange(self.entries), column] = 0xFFFFFFFF
        return min_indices


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of previous occurrences."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    # Pack the position into the low bits so that a plain sort groups equal k-mers in text order.
    position_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
    order = (np.sort(kmers & ~position_mask | positions) & position_mask).view(np.int64)
    sorted_kmers = kmers[order]
    is_first = np.append(True, sorted_kmers[1:] != sorted_kmers[:-1])
    hashes = np.empty(len(kmers), np.uint32)
    hashes[order] = mix_bits(
        sorted_kmers + positions - np.maximum.accumulate(positions * is_first)
    )
    return hashes


def add_fingerprints(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add `output_col`, an integer array holding the fingerprint of the full text in `text_col`.

    Equal texts have equal fingerprints. A text shorter than a k-mer is treated as a single k-mer, and a null
    or empty text gives all zeros. Hash ties go to the earlier k-mer. All rows are returned, including
    duplicates and rows with a null id. Empty input gives empty output, and an existing `output_col` is
    overwritten. No shuffle is required.
    """
    fingerprint_udf = make_text_udf(
        lambda texts: [scheme.fingerprint(text) for text in texts], "array<int>"
    )
    return docs.withColumn(output_col, fingerprint_udf(text_bytes(text_col)))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two fingerprints, from 0 to 1."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per entry."""
    hex_entries = F.transform(
        fingerprint, lambda entry: F.lpad(F.hex(entry.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(hex_entries, ""))
