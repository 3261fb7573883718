"""Byte-level byte-pair encoding (BPE) and decoding using the merge ranks from a `.tiktoken` file."""

import base64
import heapq
from array import array
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    append_columns,
    sizes_to_offsets,
    flat_bytes,
    to_list_array,
    to_binary_array,
)
from fleetledger.llm.pretokenize import Pretokenizer

# Per-task token cache limits: the number of pre-tokenized pieces, and the maximum bytes per piece.
CACHE_ENTRIES = 400_000
CACHE_PIECE_BYTES = 64
# Sentinel used both as the piece terminator and as the rank of a pair that cannot be merged.
_NO_TOKEN = (1 << 31) - 1
_ENCODED_SCHEMA = "token_ids array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded binary"


class ByteBpe:
    """Byte-level BPE tokenizer in which each token id is also its merge rank. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a vocabulary with one base64 token and rank per line. The file is only needed on the driver."""
        with open(path, "rb") as vocab_file:
            entries = (line.split() for line in vocab_file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace `token_ids` and `token_ends` (each token's exclusive end byte offset in `text`).

        Each text is encoded independently and without truncation, so duplicate rows get the same tokens. Null or
        empty text produces no tokens. Invalid UTF-8 is first replaced with U+FFFD. Empty input gives empty output.
        """
        return append_columns(
            _with_valid_text(docs_df), ["text"], self._encoder(), _ENCODED_SCHEMA
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace `decoded`, the bytes decoded from `token_ids`.

        The column is binary because a token may end mid-character. A null list is treated as empty, and
        null or out-of-vocabulary ids are skipped.
        """
        return append_columns(
            encoded_df, ["token_ids"], self._decoder(), _DECODED_SCHEMA
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs_df))` with one Python worker per task instead of two."""
        encode_texts = self._encoder()
        decode_ids = self._decoder()

        def encode_and_decode(texts):
            ids, ends = encode_texts(texts)
            return [ids, ends, *decode_ids(ids)]

        return append_columns(
            _with_valid_text(docs_df),
            ["text"],
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        )

    def _encoder(self) -> Callable[[pa.Array], list]:
        pretokenizer = Pretokenizer()
        merger = _PairMerger(self.ranks)
        token_lengths = np.zeros(max(self.ranks.values()) + 1, np.int32)
        token_lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]

        def encode_texts(texts):
            data, offsets = flat_bytes(texts)
            starts = pretokenizer.piece_starts(data, offsets)
            pieces = to_binary_array(
                data, np.append(starts, len(data))
            ).dictionary_encode()
            merged = merger.merge(
                pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            packed, piece_offsets = flat_bytes(
                pa.array(merged, pa.large_binary()).take(pieces.indices)
            )
            ids = packed.view(np.int32)
            text_offsets = piece_offsets[np.searchsorted(starts, offsets)] // 4
            ends = np.cumsum(token_lengths.take(ids)) - np.repeat(
                offsets[:-1], np.diff(text_offsets)
            )
            return [
                to_list_array(ids, text_offsets),
                to_list_array(ends.astype(np.int32), text_offsets),
            ]

        return encode_texts

    def _decoder(self) -> Callable[[pa.Array], list]:
        unk_id = max(self.ranks.values()) + 1
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        vocabulary = pa.array(
            [id_to_token.get(rank, b"") for rank in range(unk_id + 1)],
            pa.large_binary(),
        )

        def decode_ids(id_lists):
            ids = id_lists.flatten().fill_null(unk_id).to_numpy()
            data, offsets = flat_bytes(
                vocabulary.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
            )
            return [
                to_binary_array(
                    data,
                    offsets[
                        sizes_to_offsets(
                            pc.list_value_length(id_lists).fill_null(0).to_numpy()
                        )
                    ],
                )
            ]

        return decode_ids


def _with_valid_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("text", F.make_valid_utf8("text"))


class _PairMerger:
    """Encodes pieces as packed 32-bit ids by merging adjacent pairs, lowest rank first and leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._cache: dict[bytes, bytes] = {}
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (_NO_TOKEN << 32 | _NO_TOKEN, _NO_TOKEN)]
        ).T.copy()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids for a list of distinct pieces. A piece that is already a token is never split."""
        if len(self._cache) > CACHE_ENTRIES or not self._cache:
            self._cache = {
                token: array("i", [rank]).tobytes()
                for token, rank in self._ranks.items()
            }
        cached_ids = list(map(self._cache.get, pieces))
        short_pieces = [
            piece
            for piece, ids in zip(pieces, cached_ids)
            if not ids and len(piece) <= CACHE_PIECE_BYTES
        ]
        self._cache.update(zip(short_pieces, self._merge_together(short_pieces)))
        return [
            ids or self._cache.get(piece) or self._merge_long(piece)
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _rank_at(self, ids: np.ndarray, indices: np.ndarray) -> np.ndarray:
        pair_keys = ids[indices] << 32 | ids[indices + 1]
        lookup_indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[lookup_indices] == pair_keys,
            self._pair_ranks[lookup_indices],
            _NO_TOKEN,
        )

    def _merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in vectorized passes, each of which applies the lowest-ranked merge in every piece."""
        data, offsets = flat_bytes(pa.array(pieces, pa.binary()))
        ids = np.insert(self._byte_ids[data], offsets[1:], _NO_TOKEN)
        offsets = offsets + np.arange(len(offsets))
        ranks = np.roll(self._rank_at(ids, np.arange(len(ids)) - 1), -1)
        while True:
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            indices = best_merges[best_merges >> 32 != _NO_TOKEN] & _NO_TOKEN
            if not len(indices):
                packed = ids.astype(np.int32).tobytes()
                return [
                    packed[start : stop - 4]
                    for start, stop in pairwise((4 * offsets).tolist())
                ]
            ids[indices] = ranks[indices]
            ids = np.delete(ids, indices + 1)
            ranks = np.delete(ranks, indices + 1)
            offsets -= np.searchsorted(indices, offsets)
            indices -= np.arange(len(indices))
            ranks[indices - 1], ranks[indices] = self._rank_at(
                ids, indices - 1
            ), self._rank_at(ids, indices)

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode a long piece using a heap of candidate pairs, avoiding the quadratic cost of repeated passes."""
        get_rank, size = self._ranks.get, len(piece)
        # Tokens are indexed by start offset. A token merged into its predecessor has an end offset of -1.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return array(
            "i",
            [
                get_rank(piece[start:end])
                for start, end in enumerate(ends[:size])
                if end > 0
            ],
        ).tobytes()


def decode_range(start: Column, stop: Column) -> Column:
    """Return the bytes of the zero-based token range [`start`, `stop`) by slicing `text` at the token offsets."""

    def byte_offset(n_tokens: Column) -> Column:
        return F.coalesce(
            F.get("token_ends", F.least(n_tokens, F.size("token_ends")) - 1), F.lit(0)
        )

    return F.substring(
        F.col("text").cast("binary"),
        byte_offset(start) + 1,
        byte_offset(stop) - byte_offset(start),
    )
