"""Banded, bit-parallel edit distance as a Spark expression."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.llm.corpus import let

# A single edit removes at most two character bigrams and adds at most two.
BIGRAMS_PER_EDIT = 4


def bigram_parity_sketch(text: Column) -> Column:
    """Compute a 64-bit sketch in which each character bigram flips one bit.

    Sketches of texts that are n edits apart differ in at most n * BIGRAMS_PER_EDIT bits.
    """

    def build_sketch(chars: Column) -> Column:
        bigram_hashes = F.zip_with(
            chars,
            F.slice(chars, 2, F.size(chars)),
            lambda left, right: F.hash(left, right),
        )
        return F.aggregate(
            bigram_hashes,
            _long(0),
            lambda acc, x: acc.bitwiseXOR(_bit_mask(x.bitwiseAND(63))),
        )

    return let(F.split(text, ""), build_sketch)


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two texts is at most `max_edits`.

    The common prefix and suffix are stripped first, so the cost scales with the part that differs.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError(
            "the band must fit in a long, so max_edits must be from 0 to 30"
        )

    def compare(stripped_texts: Column) -> Column:
        chars = F.transform(
            stripped_texts, lambda text: F.array_remove(F.split(text, ""), "")
        )
        return let(chars, lambda pair: _banded_edit_match(pair[0], pair[1], max_edits))

    # Reversing both texts preserves the edit distance and turns their common suffix into a common prefix.
    reversed_texts = F.transform(
        _strip_common_prefix(F.array(left, right)), lambda text: F.reverse(text)
    )
    return let(_strip_common_prefix(reversed_texts), compare)


def _strip_common_prefix(texts: Column) -> Column:
    """Strip the common prefix from an array of two texts, using binary search to find its length."""
    steps = F.lit([1 << power for power in range(30, -1, -1)])

    def strip_prefix(pair: Column, min_length: Column) -> Column:
        def extend_prefix(offset: Column, step: Column) -> Column:
            is_match = F.substr(pair[0], offset + 1, step) == F.substr(
                pair[1], offset + 1, step
            )
            return F.when(
                (step <= min_length - offset) & is_match, offset + step
            ).otherwise(offset)

        prefix_length = F.aggregate(steps, F.lit(0), extend_prefix)
        return let(
            prefix_length,
            lambda length: F.transform(pair, lambda text: F.substr(text, length + 1)),
        )

    return let(
        texts,
        lambda pair: let(
            F.least(F.length(pair[0]), F.length(pair[1])),
            lambda size: strip_prefix(pair, size),
        ),
    )


def _banded_edit_match(left: Column, right: Column, max_edits: int) -> Column:
    """Traverse the edit matrix one character of `right` at a time, within `max_edits` of its main diagonal.

    The state holds one bit vector per edit count. Bit `max_edits + d` is set if that many edits are enough
    to advance d characters further in `left` than in `right`. A few bit shifts update the whole band.
    """
    diagonals = range(-max_edits, max_edits + 1)

    def advance_state(state: Column, match_mask: Column) -> Column:
        next_state = [state[0].bitwiseAND(match_mask)]
        for edits in range(1, max_edits + 1):
            substituted = state[edits - 1]
            inserted = F.shiftright(substituted, 1)
            deleted = F.shiftleft(next_state[-1], 1)
            matched = state[edits].bitwiseAND(match_mask)
            next_state.append(
                matched.bitwiseOR(substituted).bitwiseOR(inserted).bitwiseOR(deleted)
            )
        return F.array(*next_state)

    def consume_char(state: Column, index: Column) -> Column:
        match_bits = [
            F.when(
                F.get(left, index + d) == right[index], _long(1 << (max_edits + d))
            ).otherwise(0)
            for d in diagonals
        ]
        next_state = let(
            reduce(add, match_bits), lambda match_mask: advance_state(state, match_mask)
        )
        return F.when(state[max_edits] == 0, state).otherwise(next_state)

    initial_state = F.array(
        *[_long(((2 << edits) - 1) << max_edits) for edits in range(max_edits + 1)]
    )
    final_state = F.aggregate(
        F.transform(right, lambda _, index: index), initial_state, consume_char
    )
    length_diff = F.size(left) - F.size(right)
    return (F.abs(length_diff) <= max_edits) & (
        final_state[max_edits].bitwiseAND(_bit_mask(length_diff + max_edits)) != 0
    )


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _long(1), position)
