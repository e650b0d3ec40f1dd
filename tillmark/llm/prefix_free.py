"""Sort suffixes by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger is a short string selected by a rolling hash of its content alone. A phrase extends from the
start of one trigger to the end of the next, so no phrase suffix that contains a full trigger is a
prefix of another. Two suffixes of the text are therefore ordered by the remainders of their phrases,
with ties broken by the sequences of phrases that follow.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tillmark.llm.hashing import MULTIPLIER


class PrefixFreeParser:
    """A parser for comparing windows of `length` bytes. Every window contains a full trigger."""

    def __init__(self, length: int):
        if length < 2:
            raise ValueError("a window must have at least two bytes")
        self.length = length
        self.gram = min(max(length // 4, 1), 8)
        self.max_gap = max(length // 3, 1)
        self.trigger_size = self.gram + self.max_gap

    def triggers(self, text: bytes) -> np.ndarray:
        """Return the start offsets of triggers: substrings whose minimum n-gram hash is at the first or last n-gram.

        Unlike a modulus test on the hash, this rule leaves no gap longer than `max_gap`,
        even in periodic text, so phrase length is bounded.
        """
        ngrams = np.ndarray(
            len(text) - self.gram + 1, "<u8", text + bytes(8), strides=(1,)
        )
        hashes = (((ngrams << (64 - 8 * self.gram)) * MULTIPLIER) >> 32).astype(
            np.uint32
        )
        rolling_min, width = hashes, 1
        while width <= self.max_gap:
            step = min(width, self.max_gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (rolling_min == hashes[: -self.max_gap])
            | (rolling_min == hashes[self.max_gap :])
        )

    def runs(self, text: bytes) -> list[list[int]]:
        """Return `[anchor, content, first, last]` for each phrase, whose windows start at `first` through `last`.

        `anchor` hashes the bytes common to all those windows, starting at the phrase's closing trigger, so
        equal windows have equal anchors. `content` hashes all bytes of the run. In highly repetitive
        text, a run already known to be a duplicate is extended over the duplicates that follow it.
        """
        max_start = len(text) - self.length
        anchor_size = self.length - self.max_gap + 1
        runs = []
        content_counts = {}
        first = 0
        previous_is_duplicate = False
        for trigger in self.triggers(text).tolist() if max_start >= 0 else ():
            if first > max_start:
                break
            last = min(trigger, max_start)
            content_hash = xxh3_64_intdigest(text[first : last + self.length])
            content_counts[content_hash] = count = (
                content_counts.get(content_hash, 0) + 1
            )
            if count > 2 and previous_is_duplicate:
                runs[-1][-1] = last
            else:
                runs.append(
                    [
                        xxh3_64_intdigest(text[trigger : trigger + anchor_size]),
                        content_hash,
                        first,
                        last,
                    ]
                )
            first = trigger + 1
            previous_is_duplicate = count > 1
        return runs

    def sort_windows(self, excerpts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of the excerpts' windows and a mask of entries equal to their predecessor.

        Each excerpt holds the bytes of one run. Windows are indexed consecutively across the excerpts.
        """
        parses = list(self._phrases(excerpts))
        dictionary = _ranks([phrase for phrases in parses for phrase in phrases])

        # Build the suffix array of the parse and its longest common prefix (LCP) array, in bytes.
        parse_suffixes = [
            [dictionary[phrase] for phrase in phrases[1:]] for phrases in parses
        ]
        parse_order = sorted(range(len(parses)), key=parse_suffixes.__getitem__)
        trigger_offsets = (
            np.array([len(phrases[0]) for phrases in parses]) - self.trigger_size
        )
        lcp = _common_prefix_lengths(
            [excerpts[i][trigger_offsets[i] :] for i in parse_order], self.length
        )

        # Build the suffix array of the dictionary, restricted to phrases in which windows start.
        first_phrases = {phrases[0] for phrases in parses}
        suffixes_by_phrase = {
            phrase: [phrase[pos:] for pos in range(len(phrase) - self.trigger_size + 1)]
            for phrase in first_phrases
        }
        suffix_rank = _ranks(
            [suffix for suffixes in suffixes_by_phrase.values() for suffix in suffixes]
        )
        ranks = {
            phrase: np.array([suffix_rank[suffix] for suffix in suffixes])
            for phrase, suffixes in suffixes_by_phrase.items()
        }

        window_counts = [len(excerpt) - self.length + 1 for excerpt in excerpts]
        run_index, offset = enumerate_group_items(window_counts)
        dictionary_rank = np.concatenate(
            [ranks[phrases[0]][:count] for phrases, count in zip(parses, window_counts)]
        )
        parse_rank = np.argsort(parse_order)[run_index]
        order = np.argsort(dictionary_rank * len(parses) + parse_rank)

        rank_ties = np.flatnonzero(np.diff(dictionary_rank[order]) == 0)
        left = order[rank_ties]
        right = order[rank_ties + 1]
        match_lengths = (
            trigger_offsets[run_index[right]]
            - offset[right]
            + _range_minima(lcp, parse_rank[left], parse_rank[right])
        )
        equals_previous = np.zeros(len(order), bool)
        equals_previous[rank_ties + 1] = match_lengths >= self.length
        return order, equals_previous

    def _phrases(self, excerpts: Sequence[bytes]) -> Iterator[list[bytes]]:
        """Yield the phrases of each excerpt. The first phrase omits its first byte, and the last is truncated."""
        bounds = np.cumsum([0, *map(len, excerpts)])
        triggers = self.triggers(b"".join(excerpts))
        lows = np.searchsorted(triggers, bounds[:-1])
        highs = np.searchsorted(triggers, bounds[1:] - self.trigger_size, "right")
        for excerpt, start, low, high in zip(excerpts, bounds, lows, highs):
            split_points = [0, *(triggers[low:high] - start).tolist(), len(excerpt)]
            yield [
                excerpt[begin : end + self.trigger_size]
                for begin, end in pairwise(split_points)
            ]


def enumerate_group_items(counts: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and offset within its group, given the sizes of consecutive groups."""
    group_index = np.repeat(np.arange(len(counts)), counts)
    return (
        group_index,
        np.arange(len(group_index)) - (np.cumsum(counts) - counts)[group_index],
    )


def _ranks(strings: Sequence[bytes]) -> dict[bytes, int]:
    return {string: rank for rank, string in enumerate(sorted(set(strings)))}


def _common_prefix_lengths(
    sorted_strings: Sequence[bytes], max_length: int
) -> np.ndarray:
    """Return the common prefix length of each pair of adjacent strings, both padded to `max_length`."""
    padded = np.frombuffer(
        b"".join(string.ljust(max_length, b"\0") for string in sorted_strings), np.uint8
    ).reshape(-1, max_length)
    mismatches = padded[1:] != padded[:-1]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), max_length)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of `values[low:high]` for each range, using a sparse table built one level at a time."""
    minima, span = np.zeros(len(low), values.dtype), 1
    while (span_fits := high - low >= span).any():
        minima[span_fits] = np.minimum(
            values[low[span_fits]], values[high[span_fits] - span]
        )
        values = np.minimum(values[:-span], values[span:])
        span = 2 * span
    return minima
