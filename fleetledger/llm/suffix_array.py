"""Byte-level substring deduplication with a distributed sparse suffix array, keeping first occurrences.

Sampled splitters range-partition the suffixes by their leading bytes. Each bucket is sorted by
multikey quicksort (Bentley and Sedgewick, 1997), and duplicates are found from the longest common
prefixes (LCP) of adjacent suffixes. A splitter may fall among suffixes with the same prefix, which
spreads a frequent passage over many buckets; their first occurrences are then compared across buckets.
"""

import math
from collections.abc import Iterator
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
    flat_bytes,
    mark_run_starts,
    to_binary_array,
)
from fleetledger.llm.columns import unique_column_name

SAMPLES_PER_BUCKET = 16


def remove_later_copies(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_size: int = 40_000,
    sample_size: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. Returns every row with `n_bytes`, `n_removed`,
    `removed_spans` (maximal byte ranges, end-exclusive) and `kept_bytes`, which is binary because a
    removal may split a multi-byte character. Existing columns with those names are replaced.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are
    ordered by hash. Empty input produces empty output. Each task sorts `bucket_size` suffixes at a time,
    and splitters are chosen from about `sample_size` suffixes; neither setting affects the result.
    """
    sparse = SparseSuffixes(_tokenize_bytes, min_bytes, math.ceil(min_bytes / 4))
    build_keys = partial(_build_partition_keys, sparse.seed)
    splitters = _choose_splitters(docs, sparse, build_keys, bucket_size, sample_size)
    splitter_seeds = splitters.astype(f"S{sparse.seed}")

    def assign_buckets(tokens, positions, salts):
        keys = build_keys(tokens, positions, salts).view(splitters.dtype).ravel()
        seeds = keys.astype(splitter_seeds.dtype)
        on_boundary = np.searchsorted(splitter_seeds, seeds) < np.searchsorted(
            splitter_seeds, seeds, "right"
        )
        return np.searchsorted(splitters, keys), on_boundary

    def find_duplicates(suffixes):
        matches_df = search_groups(
            suffixes, partial(_search_bucket, min_bytes, sparse.seed), bucket_size
        )
        position = F.struct("doc_id", "key", "start")
        return matches_df.withColumn(
            "later", position > F.min(position).over(match_window_spec())
        ).filter("window IS NULL OR later")

    spans_col = unique_column_name(docs, "spans")
    output_schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return append_columns(
        sparse.attach_repeats(docs, spans_col, assign_buckets, find_duplicates),
        ["text", spans_col],
        _remove_spans,
        output_schema,
        [spans_col],
    )


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, comparing eight bytes at a time.

    Each segment is partitioned three ways around the pivot's current key, and only the equal partition
    advances to the next key. All segments at the same recursion level are partitioned together.
    """
    keys = (
        np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(rows))
    starts, sizes, depths = np.array([[0], [len(rows)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = sizes_to_offsets(sizes)[:-1]
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(len(segment_ids)) + (starts - offsets)[segment_ids]
        row_indices = order[positions]
        values = keys[row_indices, depths[segment_ids]]
        pivot = values[offsets + rng.integers(sizes)][segment_ids]

        partitions = []
        for mask, depth_step in (
            (values < pivot, 0),
            (values == pivot, 1),
            (values > pivot, 0),
        ):
            parent_ids = segment_ids[mask]
            counts = np.bincount(parent_ids, minlength=len(sizes))
            order[
                np.arange(len(parent_ids))
                + (starts - sizes_to_offsets(counts)[:-1])[parent_ids]
            ] = row_indices[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(partitions, axis=1)
    return order


def _tokenize_bytes(texts: pa.Array) -> Tokens:
    data, bounds = flat_bytes(texts)
    return Tokens(data, bounds, data)


def _build_partition_keys(
    seed: int, tokens: Tokens, positions: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Build each suffix's range partition key: its first `seed` bytes followed by a tie-breaking salt."""
    return np.hstack(
        [
            tokens.values[positions[:, None] + np.arange(seed)],
            salts.view(np.uint8).reshape(-1, 8),
        ]
    )


def _choose_splitters(docs, sparse, build_keys, bucket_size, sample_size) -> np.ndarray:
    records, sample_rate = sparse.sample(docs, sample_size, 1, build_keys)
    sample = np.sort(np.frombuffer(records, f"S{sparse.seed + 8}"))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = max(
        1,
        min(
            max(SAMPLES_PER_BUCKET, int(bucket_size * sample_rate)),
            len(sample) // (4 * n_partitions),
        ),
    )
    return sample[step::step].copy()


def _compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row, or -1 for the first row."""
    return np.concatenate([[-1], count_leading_true(rows[1:] == rows[:-1])])[
        : len(rows)
    ]


def _search_bucket(
    window: int, seed: int, suffixes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield windows that occur earlier in the bucket, plus boundary first occurrences to compare across buckets."""
    tokens = _tokenize_bytes(suffixes["context"])
    lead = suffixes["lead"].to_numpy()
    length = np.diff(tokens.bounds)
    anchor = tokens.bounds[:-1] + lead
    right_context = to_padded_matrix(tokens.values, anchor, length - lead, window)
    left_context = to_padded_matrix(
        tokens.values[::-1], len(tokens.values) - anchor, lead, window - seed
    )
    position_ranks = _rank_by_position(suffixes)

    # Identical contexts are adjacent after sorting, and all but the earliest are duplicates in full.
    contexts = np.hstack(
        [
            right_context,
            left_context,
            np.column_stack([lead, length]).astype(np.int32).view(np.uint8),
        ]
    )
    order = multikey_quicksort(contexts)
    context_ids = np.cumsum(_compute_lcp_array(contexts[order]) < contexts.shape[1])
    earliest, duplicates = _split_first_occurrences(context_ids, position_ranks[order])
    yield build_match_batch(suffixes, order[duplicates], 0, length[order[duplicates]])

    # Different contexts with the same seed can still share some windows.
    rows = order[earliest]
    is_shared = suffixes["shared"].to_numpy(zero_copy_only=False)
    matches_previous = _compute_lcp_array(right_context[rows]) >= seed
    rows = rows[matches_previous | np.roll(matches_previous, -1) | is_shared[rows]]
    right_lcp = _compute_lcp_array(right_context[rows])
    left_order = multikey_quicksort(left_context[rows])
    left_lcp = _compute_lcp_array(left_context[rows[left_order]])
    left_ranks = np.argsort(left_order)

    starts = length.copy()
    stops = np.zeros_like(length)
    for left_length in range(window - seed + 1):
        offset = lead[rows] - left_length
        in_bounds = (offset >= 0) & (offset + window <= length[rows])
        right_group_ids = np.cumsum(right_lcp < window - left_length)
        left_group_ids = np.cumsum(left_lcp < left_length)[left_ranks]
        window_rows = rows[in_bounds]
        offset = offset[in_bounds]
        earliest, duplicates = _split_first_occurrences(
            (right_group_ids * (len(rows) + 1) + left_group_ids)[in_bounds],
            position_ranks[window_rows],
        )
        starts[window_rows[duplicates]] = offset[duplicates]
        stops[window_rows[duplicates]] = np.maximum(
            stops[window_rows[duplicates]], offset[duplicates] + window
        )

        earliest = earliest[is_shared[window_rows[earliest]]]
        if len(earliest):
            window_rows = window_rows[earliest]
            offset = offset[earliest]
            positions = tokens.bounds[window_rows] + offset
            yield build_match_batch(
                suffixes,
                window_rows,
                offset,
                offset + window,
                tokens.excerpts(positions, positions + window),
            )

    # All windows of a context overlap at its anchor, so the duplicates form one contiguous range.
    duplicate_rows = np.flatnonzero(stops)
    yield build_match_batch(
        suffixes, duplicate_rows, starts[duplicate_rows], stops[duplicate_rows]
    )


def _rank_by_position(suffixes: pa.RecordBatch) -> np.ndarray:
    anchor = suffixes["start"].to_numpy() + suffixes["lead"].to_numpy()
    sort_keys = [anchor, suffixes["key"].to_numpy(), suffixes["doc_id"].to_numpy()]
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(mark_run_starts(*(column[order] for column in sort_keys)))
    return ranks


def _split_first_occurrences(
    group_ids: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one earliest member per group, in group order, and of all strictly later members."""
    order = np.argsort(group_ids * (ranks.max(initial=0) + 1) + ranks)
    is_group_start = mark_run_starts(group_ids[order])
    ranks = ranks[order]
    return (
        order[is_group_start],
        order[ranks > ranks[is_group_start][np.cumsum(is_group_start) - 1]],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    data, bounds = flat_bytes(texts)
    starts, stops, merged_spans, n_removed = merge_spans(spans, bounds)
    return [
        np.diff(bounds),
        n_removed,
        merged_spans,
        to_binary_array(*remove_ranges(data, bounds, starts, stops)),
    ]
