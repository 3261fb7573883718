r"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the GPT-2 regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the regex's lookahead. Each class defines a
transition function of a small finite-state machine. Function composition is associative, so a prefix scan
computes the state at every code point in a logarithmic number of array operations.
"""

import numpy as np

from fleetledger.llm.characters import (
    N_CODE_POINTS,
    decode_utf8,
    build_letter_and_number_masks,
)

# Unicode's White_Space property.
WHITE_SPACE = [
    *map(ord, "\t\n\v\f\r \x85\xa0\u1680"),
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. Directly before non-whitespace, a space is LEAD and any other whitespace is LAST. QUOTE_1 and
# QUOTE_2 are apostrophes that start a one- or two-letter contraction. FIRST is an offset added for the first code
# point of a text. Each state is named after the class that transitions to it.
LETTER, NUMBER, OTHER, BLANK, LEAD, LAST, QUOTE_1, QUOTE_2, FIRST = range(9)


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point, and whether that code point starts a new piece."""
    if char_class >= FIRST:
        state, char_class = LAST, char_class - FIRST
    if state in (QUOTE_1, QUOTE_2):
        return (LAST if state == QUOTE_1 else QUOTE_1), False
    if char_class in (QUOTE_1, QUOTE_2) and state in (OTHER, LEAD):
        return OTHER, False
    if char_class in (LETTER, NUMBER, OTHER):
        return char_class, state not in (char_class, LEAD)
    return char_class, not (char_class == state == BLANK)


class Pretokenizer:
    """GPT-2 pre-tokenizer backed by character class and state transition lookup tables."""

    def __init__(self) -> None:
        letters, numbers = build_letter_and_number_masks()
        self._classes = np.full(N_CODE_POINTS, OTHER, np.uint8)
        self._classes[letters], self._classes[numbers], self._classes[WHITE_SPACE] = (
            LETTER,
            NUMBER,
            BLANK,
        )

        # Assign an id to every transition function a class sequence can produce, so composition is a single lookup.
        transitions = [
            tuple(_next_state(state, char_class)[0] for state in range(FIRST))
            for char_class in range(2 * FIRST)
        ]
        functions = list(dict.fromkeys(transitions))
        for fn in functions:
            functions += sorted(
                {tuple(next_fn[state] for state in fn) for next_fn in transitions}
                - set(functions)
            )
        function_to_id = {fn: i for i, fn in enumerate(functions)}
        self._function_of = np.array(
            [function_to_id[fn] for fn in transitions], np.int32
        )
        composed = [
            [
                function_to_id[tuple(next_fn[state] for state in fn)]
                for next_fn in functions
            ]
            for fn in functions
        ]
        self._composed = np.array(composed, np.int32)
        # The state resets at the start of a text, so a prefix's function gives the same result for any input state.
        states = [fn[LAST] for fn in functions]
        self._opens = np.array(
            [
                [_next_state(state, char_class)[1] for char_class in range(2 * FIRST)]
                for state in states
            ]
        )

    def piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece, for concatenated valid UTF-8 texts delimited by `text_offsets`."""
        code_points, byte_offsets = decode_utf8(data)
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
        char_classes = self._classify(code_points, is_text_start)
        prefix_ids = np.roll(self._scan(self._function_of.take(char_classes)), 1)
        return byte_offsets[
            np.flatnonzero(self._opens.take(prefix_ids * (2 * FIRST) + char_classes))
        ]

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        is_whitespace = char_classes == BLANK
        run_ends = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_start[1:-1]
        )
        char_classes[run_ends] = np.where(code_points[run_ends] == ord(" "), LEAD, LAST)

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        char_classes[is_text_start[:-2]] += FIRST
        return char_classes

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan under composition. Halving the array at each level keeps the work linear."""
        if len(function_ids) < 2:
            return function_ids
        odd_prefixes = self._scan(
            self._compose(function_ids[:-1:2], function_ids[1::2])
        )
        prefixes = function_ids.copy()
        prefixes[1::2] = odd_prefixes
        prefixes[2::2] = self._compose(
            odd_prefixes[: (len(function_ids) - 1) // 2], function_ids[2::2]
        )
        return prefixes

    def _compose(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        return self._composed.take(first_ids * len(self._composed) + second_ids)
