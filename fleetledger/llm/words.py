"""Vectorized word tokenization and hashing for batches of texts, without allocating Python strings."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetledger.llm.batches import sizes_to_offsets, flat_bytes, mark_run_starts

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
# Hash words in batches so that working memory does not grow with text length.
_WORD_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values so that every input bit affects every output bit."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(_MULTIPLIER)
    return values ^ (values >> np.uint64(32))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, using about log2(width) calls to `combine`."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `width` tokens."""

    def combine_hashes(left, right):
        return (left ^ (left >> np.uint64(29))) * np.uint64(_MULTIPLIER) + right

    return mix64(reduce_windows(tokens.astype(np.uint64), width, combine_hashes))


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word i is `data[starts[i]:ends[i]]`; text t contains the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words on ASCII whitespace. Null text has no words."""
        data, byte_bounds = flat_bytes(texts)
        in_word = ~is_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word."""
        byte_values = np.arange(256, dtype=np.uint64)
        weights = mix64(byte_values + np.uint64(1)) * ~is_whitespace(byte_values)
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), _WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
            data = self.data[self.starts[batch_start] : self.ends[batch][-1]]
            starts = self.starts[batch] - self.starts[batch_start]
            sums = np.add.reduceat(
                weights.take(data) * _powers(_MULTIPLIER, len(data)), starts
            )
            hashes[batch] = mix64(sums * _powers(_INVERSE, len(data))[starts])
        return hashes


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, plus per-text offsets."""
    words = Words.of(texts)
    hashes = words.hashes()
    ngram_hashes = hash_ngrams(hashes, size)
    shingle_sets = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        is_short = stop - start < size
        shingles = (
            hash_ngrams(hashes[start:stop], stop - start)
            if is_short
            else np.sort(ngram_hashes[start : stop - size + 1])
        )
        shingle_sets.append(shingles[mark_run_starts(shingles)])
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
