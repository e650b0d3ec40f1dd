"""Two deterministic finite-state transducers that are chained to count byte-level BPE tokens.

The splitter pre-tokenizes text into pieces according to the tokenizer's split pattern. The counter
consumes the bytes of a piece, and each transition outputs the change in token count for that byte.
"""

from collections.abc import Callable, Sequence
from enum import IntEnum

import numpy as np

from tillmark.llm.hashing import code_points

# Character classes. The last four cover the letters in the contractions 's 't 'm 'd 're 've and 'll.
Char = IntEnum("Char", "END SPACE BLANK DIGIT SYMBOL QUOTE LETTER STMD RV E L", start=0)

# Splitter states, describing the current piece. SPACE and BLANK refer to the last character of a whitespace run.
Piece = IntEnum(
    "Piece",
    "NOTHING SPACE BLANK DIGITS SYMBOLS LETTERS QUOTE QUOTE_RV QUOTE_L",
    start=0,
)

# Splitter output flags: a piece starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2

_CHUNK_CHARS = 128
_PIECES_PER_BATCH = 16_384
_UNKNOWN = 255


def _splitter_transition(state: Piece, char: Char) -> tuple[Piece, int]:
    """Return the splitter's next state and boundary flags."""
    if state == Piece.QUOTE and char in (Char.RV, Char.L):
        return Piece.QUOTE_RV if char == Char.RV else Piece.QUOTE_L, 0
    if (state, char) in (
        (Piece.QUOTE, Char.STMD),
        (Piece.QUOTE_RV, Char.E),
        (Piece.QUOTE_L, Char.L),
    ):
        return Piece.NOTHING, 0
    if state == Piece.QUOTE:
        return _splitter_transition(Piece.SYMBOLS, char)
    if state in (Piece.QUOTE_RV, Piece.QUOTE_L):
        # Not a contraction, so the letter after the quote starts a new word.
        next_state, boundary_flags = _splitter_transition(Piece.LETTERS, char)
        return next_state, boundary_flags | _BEFORE
    if char == Char.END:
        return Piece.NOTHING, _HERE

    char_to_state = {
        Char.SPACE: Piece.SPACE,
        Char.BLANK: Piece.BLANK,
        Char.DIGIT: Piece.DIGITS,
    }
    char_state = char_to_state.get(
        char, Piece.LETTERS if char >= Char.LETTER else Piece.SYMBOLS
    )
    new_piece_state = Piece.QUOTE if char == Char.QUOTE else char_state
    if state not in (Piece.SPACE, Piece.BLANK):
        return (char_state, 0) if char_state == state else (new_piece_state, _HERE)
    if char_state in (Piece.SPACE, Piece.BLANK):
        return char_state, 0
    # Split off the last whitespace character: a space prefixes the next piece, and any other is its own piece.
    return (
        (char_state, _BEFORE)
        if state == Piece.SPACE
        else (new_piece_state, _BEFORE | _HERE)
    )


class Splitter:
    """Finds piece boundaries. `is_single_piece` returns whether the tokenizer leaves a string unsplit.

    Characters are classified by probing that callback, so the splitter and tokenizer agree on Unicode letters.
    """

    def __init__(self, is_single_piece: Callable[[str], bool]):
        self._stays_whole = is_single_piece
        transitions = np.array(
            [_splitter_transition(state, char) for char in Char for state in Piece],
            np.uint8,
        )
        self._following, self._cuts = transitions.T.copy()
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        fixed = {
            " ": Char.SPACE,
            "'": Char.QUOTE,
            "stmd": Char.STMD,
            "rv": Char.RV,
            "e": Char.E,
            "l": Char.L,
        }
        for chars, char_class in fixed.items():
            self._classes[code_points(chars)] = char_class

    def piece_starts(self, text: str, separator_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's start offset. Characters at `separator_offsets` delimit texts and are separate pieces.

        The text is split into chunks, and all chunks are run from every state in one vectorized pass,
        giving each chunk a map from entry state to exit state. A prefix scan composes the maps in a
        logarithmic number of steps, and a final pass from the actual entry states emits the boundaries.
        """
        classes = np.full(
            -(-len(text) // _CHUNK_CHARS) * _CHUNK_CHARS, Char.END, np.uint8
        )
        classes[: len(text)] = self._classify(code_points(text))
        classes[separator_offsets] = Char.END
        transition_indices = np.ascontiguousarray(
            classes.reshape(-1, _CHUNK_CHARS).T
        ) * np.uint8(len(Piece))

        state_maps = np.arange(len(Piece), dtype=np.uint8)[:, None]
        for indices in transition_indices:
            state_maps = self._following.take(state_maps + indices)
        stride = 1
        while stride < state_maps.shape[1]:
            state_maps[:, stride:] = np.take_along_axis(
                state_maps[:, stride:], state_maps[:, :-stride], axis=0
            )
            stride *= 2

        states = np.insert(state_maps[Piece.NOTHING, :-1], 0, Piece.NOTHING)
        for indices in transition_indices:
            indices += states
            states = self._following.take(indices)
        boundary_flags = self._cuts.take(transition_indices.T).reshape(-1)[: len(text)]
        is_start = boundary_flags & _HERE > 0
        is_start[:-1] |= boundary_flags[1:] & _BEFORE > 0
        return np.flatnonzero(is_start)

    def _classify(self, points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(points)
        unknown = np.flatnonzero(classes == _UNKNOWN)
        probes = {"a": Char.LETTER, "1": Char.DIGIT, "!": Char.SYMBOL}
        for point in np.unique(points[unknown]).tolist():
            matches = (
                char_class
                for probe, char_class in probes.items()
                if self._stays_whole(probe + chr(point))
            )
            self._classes[point] = next(matches, Char.BLANK)
        classes[unknown] = self._classes[points[unknown]]
        return classes


# A candidate start position for the last token: (bytes read since, preceding token, tokens counted since).
Opening = tuple[bytes, bytes, int]


class TokenCounter:
    """Counts the tokens of a piece in a single pass over its bytes, given the BPE merges in rank order.

    Every prefix of an encoding is the encoding of its own bytes, and a token sequence is a valid
    encoding if and only if every adjacent pair is compatible (Berglund and van der Merwe, 2023).
    The token ending at each byte is therefore unique and determined by a finite set of candidate starts.
    A byte that completes a longer token has a zero or negative count delta. Transitions are compiled
    lazily, and the cache is reset once it exceeds `max_transitions` to bound memory usage.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_transitions: int = 1_000_000
    ):
        self._max_transitions = max_transitions
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._tokens = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if (
                left not in self._tokens
                or right not in self._tokens
                or not self._may_follow(left, right, rank)
            ):
                raise ValueError(
                    f"merge {rank} joins tokens that the earlier merges do not leave side by side"
                )
            self._tokens[left + right] = rank, left, right
        self._unfinished = {
            token[:end] for token in self._tokens for end in range(1, len(token))
        }
        self._forget()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each piece `data[offsets[i] : offsets[i + 1]]`, using vectorized batches."""
        counts = np.zeros(len(offsets) - 1, np.int64)
        for batch_start in range(0, len(counts), _PIECES_PER_BATCH):
            active = np.arange(
                batch_start, min(batch_start + _PIECES_PER_BATCH, len(counts))
            )
            positions = offsets[active]
            states = np.zeros(len(active), np.int32)
            while len(active):
                states, deltas = self._step(states, data[positions])
                counts[active] += deltas
                remaining = np.flatnonzero(positions + 1 < offsets[active + 1])
                active = active[remaining]
                positions = positions[remaining] + 1
                states = states[remaining]
        return counts

    def _step(
        self, states: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte, returning the next states and token count deltas."""
        if self._n_transitions > self._max_transitions:
            active_states = [self._states[state] for state in states]
            self._forget()
            states = np.array(
                [self._number(candidates) for candidates in active_states]
            )
        transitions = self._transitions[
            self._rows[states, input_bytes >> 4], input_bytes & 15
        ]
        if not transitions.all():
            missing = transitions == 0
            for state, byte in set(
                zip(states[missing].tolist(), input_bytes[missing].tolist())
            ):
                self._compile(state, byte)
            transitions = self._transitions[
                self._rows[states, input_bytes >> 4], input_bytes & 15
            ]
        return transitions >> 8, transitions.astype(np.int8)

    def _forget(self) -> None:
        """Reset the transition cache, leaving only the start state.

        The state and a byte's high nibble select a transition row, and the low nibble selects the column.
        Each entry packs the next state above a one-byte token count delta, or is 0 if not yet compiled.
        """
        self._rows, self._transitions = np.zeros(
            (2, self._max_transitions + 2 * _PIECES_PER_BATCH + 1, 16), np.int32
        )
        self._n_rows = self._n_transitions = 0
        self._states: list[tuple[Opening, ...]] = [((b"", b"", 0),)]
        self._numbers: dict[tuple[Opening, ...], int] = {}
        self._openings: dict[Opening, Opening] = {}

    def _compile(self, state: int, byte: int) -> None:
        symbol = bytes([byte])
        extended = [
            (prefix + symbol, prev, count)
            for prefix, prev, count in self._states[state]
        ]
        last_token, delta = next(
            (prefix, 1 - count)
            for prefix, prev, count in extended
            if prefix in self._tokens
            and (not prev or self._may_follow(prev, prefix, len(self._rank)))
        )
        candidates = [
            (prefix, prev, count + delta)
            for prefix, prev, count in extended
            if prefix in self._unfinished
        ]
        row = self._rows.item(state, byte >> 4)
        if not row:
            row = self._rows[state, byte >> 4] = self._n_rows = self._n_rows + 1
        self._transitions[row, byte & 15] = (
            self._number((*candidates, (b"", last_token, 0))) << 8 | delta & 255
        )
        self._n_transitions += 1

    def _number(self, candidates: tuple[Opening, ...]) -> int:
        if candidates not in self._numbers:
            self._states.append(
                tuple(
                    self._openings.setdefault(candidate, candidate)
                    for candidate in candidates
                )
            )
            self._numbers[self._states[-1]] = len(self._states) - 1
        return self._numbers[candidates]

    def _may_follow(self, left: bytes, right: bytes, rank_limit: int) -> bool:
        """Return True if no merge ranked before `rank_limit` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order to check every pair that was adjacent at the boundary.
        """
        while self._rank.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._tokens[left],
                self._tokens[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False
