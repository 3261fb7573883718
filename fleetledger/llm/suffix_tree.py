"""Repeated passage removal with a prefix-partitioned, word-level sparse suffix tree.

The full tree is never built. Each prefix is extended word by word until its suffixes fit in memory
(vertical partitioning: Mansour et al., "ERA", 2011), and each task builds the subtrees for its prefixes
top-down. The suffixes under an internal node match up to its depth and then diverge; extending a match
between two of them as far left as possible gives a maximal repeat. A prefix that is still too frequent
at seed length is salted across several subtrees, whose distinct windows are then compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.anchors import (
    SPANS_TYPE,
    SparseSuffixes,
    Tokens,
    build_match_batch,
    count_leading_true,
    merge_spans,
    to_padded_matrix,
    match_window_spec,
    search_groups,
    remove_ranges,
)
from fleetledger.llm.batches import (
    append_columns,
    sizes_to_offsets,
    mark_run_starts,
    to_binary_array,
)
from fleetledger.llm.columns import unique_column_name
from fleetledger.llm.words import Words, is_whitespace, mix64

TYPICAL_WORD_BYTES = 6
# A prefix with fewer occurrences than this in the sample is never treated as too frequent.
MIN_SAMPLED = 16


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    group_size: int = 20_000,
    sample_size: int = 200_000,
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once.

    All occurrences are removed, including those within one document, and are matched against the
    original input. Words are split on ASCII whitespace and compared without normalization. Returns every
    row with cleaned `text`, `n_words`, `n_removed` and `removed_spans` (maximal word index ranges,
    end-exclusive); existing columns with those names are replaced. Each word is removed with its
    trailing whitespace, so text without repeats is unchanged.

    Null text stays null and has no words, and texts are never truncated. Every row is a separate
    document regardless of id, so duplicate rows match each other. Empty input produces empty output.
    A subtree holds at most `group_size` suffixes, and prefix frequencies are estimated from about
    `sample_size` suffixes; neither setting affects the result.
    """
    sparse = SparseSuffixes(_tokenize_words, min_words, math.ceil(min_words / 5))
    prefixes = _Prefixes.estimate(docs, sparse, group_size, sample_size)

    def find_duplicates(suffixes):
        matches_df = search_groups(
            suffixes, partial(_search_subtrees, min_words, sparse.seed), group_size
        )
        return matches_df.withColumn(
            "subtrees", F.count("*").over(match_window_spec())
        ).filter("window IS NULL OR subtrees > 1")

    spans_col = unique_column_name(docs, "spans")
    spans_df = sparse.attach_repeats(docs, spans_col, prefixes.route, find_duplicates)
    output_schema = (
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    return append_columns(
        spans_df, ["text", spans_col], _remove_spans, output_schema, [spans_col]
    )


@dataclass(frozen=True)
class _Prefixes:
    """Prefix partitioner: sorted hashes of the prefixes too frequent for one group, and how many groups each needs."""

    longest: int
    frequent: np.ndarray
    n_groups: np.ndarray

    @classmethod
    def estimate(
        cls, docs: DataFrame, sparse: SparseSuffixes, group_size: int, sample_size: int
    ) -> "_Prefixes":
        def hash_prefixes(tokens, positions, _):
            return _prefix_hashes(tokens, positions, sparse.seed)

        records, sample_rate = sparse.sample(
            docs, sample_size, TYPICAL_WORD_BYTES, hash_prefixes
        )
        sample = np.frombuffer(records, np.uint64)
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        limit = max(
            MIN_SAMPLED,
            min(
                group_size * sample_rate, len(sample) / sparse.seed / (8 * n_partitions)
            ),
        )
        hashes, counts = np.unique(sample, return_counts=True)
        return cls(
            sparse.seed,
            hashes[counts > limit],
            np.ceil(counts[counts > limit] / limit).astype(np.uint64),
        )

    def route(
        self, tokens: Tokens, positions: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group each suffix by its shortest infrequent prefix, adding a salt if even the full seed is frequent."""
        hashes = _prefix_hashes(tokens, positions, self.longest)
        length = count_leading_true(np.isin(hashes, self.frequent))
        is_shared = length == self.longest
        groups = hashes[np.arange(len(positions)), length - is_shared]
        groups[is_shared] += (
            salts[is_shared]
            % self.n_groups[np.searchsorted(self.frequent, groups[is_shared])]
        )
        return groups, is_shared


def _prefix_hashes(
    tokens: Tokens, positions: np.ndarray, max_length: int
) -> np.ndarray:
    hashes = tokens.values[positions[:, None] + np.arange(max_length)]
    for length in range(1, max_length):
        hashes[:, length] += mix64(hashes[:, length - 1])
    return hashes


def _tokenize_words(texts: pa.Array) -> Tokens:
    words = Words.of(texts)
    return Tokens(words.hashes(), words.bounds, words.data, words.starts, words.ends)


def _search_subtrees(
    window: int, seed: int, suffixes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield repeats of at least `window` words, plus the windows of shared seeds to compare across subtrees."""
    words = Words.of(suffixes["context"])
    word_bytes = to_binary_array(
        words.data[~is_whitespace(words.data)],
        sizes_to_offsets(words.ends - words.starts),
    )
    word_ids = word_bytes.dictionary_encode().indices.to_numpy() + 1
    lead = suffixes["lead"].to_numpy()
    length = np.diff(words.bounds)
    anchor = words.bounds[:-1] + lead
    right_context = to_padded_matrix(word_ids, anchor, length - lead, window + 1)
    left_context = to_padded_matrix(
        word_ids[::-1], len(word_ids) - anchor, lead, window - seed + 1
    )

    # Sort by left context so that, within a node, each suffix is adjacent to its longest left match.
    left_order = np.argsort(left_context.view(f"S{left_context.strides[0]}").ravel())
    left_extent, right_extent = np.zeros((2, len(lead)), np.int64)
    for depth, leaves, nodes in _iter_internal_nodes(right_context, left_order):
        if depth >= seed:
            same_node = nodes[1:] == nodes[:-1]
            current = leaves[1:][same_node]
            previous = leaves[:-1][same_node]
            left_lcp = np.minimum(
                count_leading_true(left_context[current] == left_context[previous]),
                lead[current],
            )
            is_match = left_lcp + depth >= window
            for rows in (current[is_match], previous[is_match]):
                left_extent[rows], right_extent[rows] = (
                    np.maximum(left_extent[rows], left_lcp[is_match]),
                    depth,
                )

    # All repeats of a suffix overlap at its anchor, so they form one contiguous range.
    duplicate_rows = np.flatnonzero(right_extent)
    yield build_match_batch(
        suffixes,
        duplicate_rows,
        (lead - left_extent)[duplicate_rows],
        (lead + right_extent)[duplicate_rows],
    )
    yield _find_shared_windows(window, suffixes)


def _iter_internal_nodes(
    suffixes: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Build the suffix tree of the zero-terminated rows top-down, one depth at a time.

    Yields each depth, the leaves under its internal nodes, and each leaf's node id. Leaves within a
    node keep their input order.
    """
    nodes = np.zeros(len(leaves), np.int64)
    for depth in range(suffixes.shape[1]):
        next_tokens = suffixes[leaves, depth]
        diverges = (
            mark_run_starts(next_tokens) | (next_tokens == 0)
        ) & ~mark_run_starts(nodes)
        if not diverges.any():
            continue
        branching = np.flatnonzero(np.isin(nodes, nodes[diverges]))
        yield depth, leaves[branching], nodes[branching]

        edge_order = branching[
            np.argsort((nodes[branching] << 32) + next_tokens[branching], kind="stable")
        ]
        leaves = leaves.copy()
        leaves[branching], next_tokens[branching] = (
            leaves[edge_order],
            next_tokens[edge_order],
        )
        is_node_start = mark_run_starts(nodes, next_tokens) | (next_tokens == 0)
        is_internal = ~(is_node_start & np.roll(is_node_start, -1))
        leaves = leaves[is_internal]
        nodes = np.cumsum(is_node_start)[is_internal]


def _find_shared_windows(window: int, suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Return one occurrence of each distinct window whose seed may also appear in other subtrees."""
    shared_rows = np.flatnonzero(suffixes["shared"].to_numpy(zero_copy_only=False))
    positions = {}
    for context, row in dict(
        zip(suffixes["context"].take(shared_rows).to_pylist(), shared_rows.tolist())
    ).items():
        words = context.split()
        for offset in range(len(words) - window + 1):
            positions[b" ".join(words[offset : offset + window])] = row, offset
    rows, offsets = np.array(list(positions.values()), np.int64).reshape(-1, 2).T
    return build_match_batch(
        suffixes,
        rows,
        offsets,
        offsets + window,
        pa.array(list(positions), pa.binary()),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = Words.of(texts)
    starts, stops, merged_spans, n_removed = merge_spans(spans, words.bounds)
    text_end = words.byte_bounds[np.searchsorted(words.bounds, starts, "right")]
    next_word_start = np.append(words.starts, len(words.data))[stops]
    remaining = remove_ranges(
        words.data,
        words.byte_bounds,
        words.starts[starts],
        np.minimum(next_word_start, text_end),
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return [
        to_binary_array(*remaining).view(pa.string()).take(nullable_indices),
        np.diff(words.bounds),
        n_removed,
        merged_spans,
    ]
