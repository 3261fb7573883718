"""Numeric surface features for each line of a text. They use no vocabulary, so they are language-agnostic."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetledger.llm.batches import offsets_to_segment_ids, mark_run_starts
from fleetledger.llm.words import Words, mix64

_BYTE_KINDS = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&@^~=+_",
    "markup": b"|<>[]{}/\\",
    "exclamations": b"!?",
    "stops": b".,;:",
    "not_ascii": bytes(range(128, 256)),
}
_SENTENCE_ENDS = list(b".!?\"')")
FEATURES = (
    *_BYTE_KINDS,
    "log_words",
    "log_word_length",
    "stuttered_words",
    "repeated_pairs",
    "letterless_words",
    "ends_sentence",
    "repeated_line",
)


class LineFeatures(NamedTuple):
    """The source text index, length in bytes and FEATURES values of each non-blank line."""

    text: np.ndarray
    length: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split the texts on LF and compute the features of each non-blank line, in order."""
    words = Words.of(texts)
    if not len(words.starts):
        return LineFeatures(
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros((0, len(FEATURES)), np.float32),
        )
    text_ids = offsets_to_segment_ids(words.bounds)
    is_line_start = mark_run_starts(
        text_ids, np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    )
    first_word_idx = np.flatnonzero(is_line_start)
    line_ids = np.cumsum(is_line_start) - 1
    n_words = np.diff(first_word_idx, append=len(is_line_start))
    starts = words.starts[first_word_idx]
    ends = words.ends[first_word_idx + n_words - 1]

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_ids, mask) / n_words

    hashes = words.hashes()
    prev_hashes = np.where(is_line_start, np.uint64(0), np.roll(hashes, 1))
    bigram_hashes = mix64(mix64(prev_hashes) + hashes)
    initials = words.data[words.starts] | 0x20
    columns = [
        *(count / (ends - starts) for count in _count_kinds(words.data, starts, ends)),
        np.log(n_words),
        np.log((ends - starts) / n_words),
        word_fraction(hashes == prev_hashes),
        word_fraction(_is_duplicate(bigram_hashes, line_ids)),
        word_fraction(
            (initials < ord("a")) | ((initials > ord("z")) & (initials < 0x80))
        ),
        np.isin(words.data[ends - 1], _SENTENCE_ENDS),
        _is_duplicate(
            np.add.reduceat(bigram_hashes, first_word_idx), text_ids[first_word_idx]
        ),
    ]
    return LineFeatures(
        text_ids[first_word_idx],
        ends - starts,
        np.stack(columns, axis=1, dtype=np.float32),
    )


def _count_kinds(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    kind_lookup = np.zeros(256, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values(), 1):
        kind_lookup[list(byte_values)] = kind
    kinds = kind_lookup[data]
    positions_by_kind = (
        np.flatnonzero(kinds == kind) for kind in range(1, len(_BYTE_KINDS) + 1)
    )
    return [
        np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        for positions in positions_by_kind
    ]


def _is_duplicate(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        hashes + mix64(group_ids.astype(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse] > 1
