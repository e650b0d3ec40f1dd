"""Hash words and n-grams into NumPy uint64 arrays."""

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * MULTIPLIER
    values = (values ^ (values >> 29)) * MULTIPLIER
    return values ^ (values >> 32)


def word_hashes(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and hash each word."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` symbols. Shorter input gives one hash, and empty input gives an empty array."""
    width = min(width, len(symbols))
    hashes = np.full(len(symbols) - width + 1 if width else 0, width, np.uint64)
    for offset in range(width):
        hashes *= MULTIPLIER
        hashes += symbols[offset : offset + len(hashes)]
    return mix_bits(hashes)
