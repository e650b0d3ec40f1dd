"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so within a size band their Hamming distance has an upper bound k.
Elements are hashed into more than k / 2 partitions, so some partition contains at most one difference.
Each partition is split into three cells, and each pair of cells yields a signature: the hash of the set's
elements in those cells. Similar sets share the signature of the pair that excludes the difference.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np

from tillmark.llm.hashing import ngram_hashes, mix_bits, word_hashes

_CELLS = 3

# Partitions per allowed difference. Any excess over 0.5 gives similar sets extra shared
# signatures, which lets each set drop its most frequent ones.
_PARTITIONS_PER_DIFFERENCE = 0.6

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Band:
    """Signature parameters for a set in size band `number`. `spare` is how many signatures it can safely drop."""

    number: int
    partitions: int
    spare: int


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of `width`-word shingles that match at a Jaccard similarity of at least `percent`%."""

    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of a text's distinct shingles, after lowercasing ASCII letters."""
        hashes = np.sort(ngram_hashes(word_hashes(text.lower()), self.width))
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def bands(self, size: int) -> tuple[Band, ...]:
        """Return the set's size band, plus the next if it may hold a match. Pairs join in the larger set's band."""
        return _size_bands(size, self.percent) if size else ()

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's signatures for all its bands. The sign bit is set for odd-numbered bands."""
        band_signatures = [np.empty(0, np.uint64)]
        for band in self.bands(len(shingles)):
            cells = np.zeros((band.partitions, _CELLS), np.uint64)
            np.add.at(
                cells.reshape(-1),
                (((shingles >> 32) * cells.size) >> 32).view(np.int64),
                shingles,
            )
            subset_sums = (cells.sum(axis=1, keepdims=True) - cells).reshape(-1)
            tagged_sums = (
                subset_sums
                + np.arange(cells.size, dtype=np.uint64)
                + (band.number << 32)
            )
            band_signatures.append(
                (mix_bits(tagged_sums) >> 1) | np.uint64((band.number % 2) << 63)
            )
        return np.concatenate(band_signatures).view(np.int64)

    def roots(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the smallest index in each set's connected component within a block of sets."""
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets)
        adjacency = 100 * overlaps >= self.percent * (sizes[:, None] + sizes - overlaps)
        roots = np.where(adjacency.any(axis=1), -1, np.arange(len(sets)))
        for start in range(len(sets)):
            frontier = [start] if roots[start] < 0 else []
            while len(frontier):
                roots[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return roots


@lru_cache(maxsize=1 << 14)
def _size_bands(size: int, percent: int) -> tuple[Band, ...]:
    def max_match_size(set_size: int) -> int:
        return set_size * 100 // percent

    def max_hamming_distance(smaller_size: int, larger_size: int) -> int:
        return (smaller_size + larger_size) * (100 - percent) // (100 + percent)

    def build_band(number: int, upper_bound: int) -> Band:
        n_partitions = (
            ceil(
                _PARTITIONS_PER_DIFFERENCE
                * max_hamming_distance(upper_bound, upper_bound)
            )
            + 1
        )
        max_distance = max_hamming_distance(
            size, min(upper_bound, max_match_size(size))
        )
        # One difference in a partition leaves one of its signatures unchanged; two may leave none.
        min_shared = max(
            _CELLS * n_partitions - (_CELLS - 1) * max_distance,
            2 * n_partitions - max_distance,
        )
        return Band(number, n_partitions, min_shared - 1)

    number, upper_bound = 0, max_match_size(1)
    while upper_bound < size:
        number, upper_bound = number + 1, max_match_size(upper_bound + 1)
    band = build_band(number, upper_bound)
    return (
        (band, build_band(number + 1, max_match_size(upper_bound + 1)))
        if max_match_size(size) > upper_bound
        else (band,)
    )


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product over shared elements, with a zero diagonal."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_duplicate = np.append(False, np.diff(elements[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    row_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order[is_shared]
    ]
    col_indices = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = col_indices.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        chunk = slice(
            *np.searchsorted(col_indices, [start, start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, 0)
    return overlaps
