"""Minimizer-based sparse suffix selection for finding long duplicate substrings in a corpus.

A *window* is a token sequence of the minimum duplicate length. Its *anchor* is the position of its
lowest-hashing seed, a much shorter n-gram (a minimizer: Roberts et al., 2004). Identical windows have
their anchors at the same offset, so comparing the text around anchors finds every duplicate window.
Adjacent windows share an anchor, and an anchor with a unique seed cannot belong to a duplicate window.
Only suffixes at the remaining anchors are shuffled. Hashes select candidates; text comparison confirms them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    to_positional_columns,
    to_list_array,
    map_batches,
    split_batches,
    mark_run_starts,
)
from fleetledger.llm.columns import row_key, unique_column_name
from fleetledger.llm.words import reduce_windows, hash_ngrams, mix64
from fleetledger.sources.scratch import materialize_with_shuffle_cleanup

# A suffix starts `lead` tokens into its `context`, which spans its windows and starts at token `start` of the text.
# `tail` counts trailing tokens that only repeat the context. `shared` means other groups may have the same seed.
SUFFIX_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "lead": pa.int32(),
        "tail": pa.int32(),
        "shared": pa.bool_(),
        "group": pa.int32(),
        "seed": pa.int32(),
        "context": pa.binary(),
    }
)
# Tokens `start` to `end` of a text: a confirmed duplicate, or a candidate `window` to compare across groups.
MATCH_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "window": pa.binary(),
    }
)
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Sentinel for a null id, chosen so that nulls sort last.
_NO_ID = (1 << 63) - 1
_WINDOW_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Tokens(NamedTuple):
    """Concatenated tokens of several texts. `starts` and `ends` are offsets into `data`, or None for byte tokens."""

    values: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text of each token range as bytes."""
        if self.starts is not None:
            starts, stops = self.starts[starts], self.ends[stops - 1]
        data = memoryview(self.data)
        return pa.array(
            [data[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())],
            pa.binary(),
        )


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, token position, range covered by its windows, and seed hash."""

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    seed: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Anchors":
        """Select anchors by index array, boolean mask or slice."""
        return Anchors(*(values[indexer] for values in self))

    def lots(self, tokens: Tokens, keys: np.ndarray) -> np.ndarray:
        """Return a pseudorandom 64-bit value per anchor that is deterministic across task retries."""
        offsets = self.place - tokens.bounds[self.text]
        return mix64(keys.view(np.uint64)[self.text] + offsets.astype(np.uint64))


@dataclass(frozen=True)
class SparseSuffixes:
    """Sparse suffix search, configured with a tokenizer and the window and seed lengths in tokens."""

    tokenize: Callable[[pa.Array], Tokens]
    window: int
    seed: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.window:
            raise ValueError(
                f"a window must have at least one token, got {self.window}"
            )

    def anchors(self, tokens: Tokens) -> Anchors:
        """Compute the anchors of all windows that do not cross a text boundary."""
        n_windows = max(0, len(tokens.values) - self.window + 1)
        runs = [np.zeros((3, 0), np.int64)]
        for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
            hashes = hash_ngrams(
                tokens.values[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1],
                self.seed,
            )
            packed_hashes = (hashes << np.uint64(32)) | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = reduce_windows(
                packed_hashes, self.window - self.seed + 1, np.minimum
            )
            run_starts = np.flatnonzero(mark_run_starts(minimizers))
            indices = (minimizers[run_starts] & _LOW_32_BITS_MASK).astype(np.int64)
            # With 48-bit hashes, about 1% of 10^12 seeds are false positives that cost an unnecessary comparison.
            runs.append(
                np.stack(
                    [
                        run_starts + offset,
                        indices + offset,
                        (hashes[indices] >> np.uint64(16)).astype(np.int64),
                    ]
                )
            )
        runs = np.concatenate(runs, axis=1)
        starts, positions, seeds = runs[:, mark_run_starts(runs[1])]

        text_idx = np.searchsorted(tokens.bounds, positions, "right") - 1
        stops = np.minimum(
            np.append(starts, n_windows)[1:] - 1 + self.window,
            tokens.bounds[text_idx + 1],
        )
        starts = np.maximum(starts, tokens.bounds[text_idx])
        return Anchors(text_idx, positions, starts, stops, seeds).take(
            stops - starts >= self.window
        )

    def sample(
        self, docs: DataFrame, size: int, bytes_per_token: int, build_records: Callable
    ) -> tuple[bytes, float]:
        """Sample about `size` suffixes (at most twice that) and return their records and the sampling rate.

        `build_records(tokens, positions, random_values)` returns a matrix with one record per suffix.
        `bytes_per_token` is an estimate of the token length.
        """
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        rate = min(
            1.0, size * bytes_per_token * (self.window - self.seed + 2) / (2 * n_bytes)
        )
        document_rate = min(1.0, 32 * rate)

        def sample_records(batches):
            for batch in split_batches(batches, "text"):
                tokens = self.tokenize(batch["text"])
                anchors = self.anchors(tokens)
                random_values = anchors.lots(tokens, batch["key"].to_numpy())
                is_sampled = mix64(random_values) / 2.0**64 <= rate / document_rate
                records = build_records(
                    tokens, anchors.place[is_sampled], random_values[is_sampled]
                )
                yield pa.record_batch(
                    {
                        "record": pa.array(
                            [row.tobytes() for row in records], pa.binary()
                        )
                    }
                )

        sampled_docs = (
            docs.select("doc_id", "text")
            .sample(document_rate, 1)
            .select(row_key().alias("key"), "text")
        )
        records = (
            map_batches(sampled_docs, sample_records, "record binary")
            .limit(2 * size)
            .toArrow()["record"]
        )
        return b"".join(records.to_pylist()), rate

    def attach_repeats(
        self,
        docs: DataFrame,
        output_col: str,
        assign_groups: Callable,
        search: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add `output_col` with each document's duplicate token ranges, which are unordered and may overlap.

        `assign_groups(tokens, positions, random_values)` returns each suffix's group and whether its seed is shared.
        `search` maps SUFFIX_SCHEMA rows to confirmed duplicates in MATCH_SCHEMA. Both joins use the full
        document rows and the same join key, so Spark shuffles the documents only once.
        """
        join_key = unique_column_name(docs, f"{output_col}_key")
        keyed_docs = docs.withColumn(join_key, row_key())
        seeds = materialize_with_shuffle_cleanup(self._repeated_seeds(docs)).toDF(
            join_key, output_col
        )
        with_seeds, input_cols = to_positional_columns(
            keyed_docs.join(seeds, join_key, "left"),
            ["text", join_key, "doc_id", output_col],
        )

        def emit_suffixes(batches):
            for batch in split_batches(batches, input_cols[0]):
                batch = batch.select(input_cols)
                yield from self._suffixes(
                    *batch.filter(batch.column(3).is_valid()).columns, assign_groups
                )

        duplicates = search(map_batches(with_seeds, emit_suffixes, SUFFIX_SCHEMA))
        spans = (
            duplicates.repartition("key")
            .groupBy("key")
            .agg(F.collect_set(F.struct("doc_id", "start", "end")))
        )
        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
        joined = keyed_docs.join(spans.toDF(join_key, output_col), join_key, "left")
        return joined.withColumn(
            output_col, F.filter(output_col, lambda span: span.doc_id == doc_id)
        ).drop(join_key)

    def _repeated_seeds(self, docs: DataFrame) -> DataFrame:
        """For each document key, collect the low 32 bits of its seed hashes that occur at two or more anchors."""

        def emit_seeds(batches):
            # A seed that repeats within a task is flagged `known` and emitted only once for cross-task counting.
            emitted_seeds = np.zeros(0, np.int64)
            for batch in split_batches(batches, "text"):
                anchors = self.anchors(self.tokenize(batch["text"]))
                order = np.argsort(anchors.seed, kind="stable")
                seeds = anchors.seed[order]
                keys = batch["key"].to_numpy()[anchors.text[order]]
                is_first = mark_run_starts(seeds)
                was_emitted = np.isin(seeds, emitted_seeds)
                is_duplicate = was_emitted | ~is_first | ~np.roll(is_first, -1)
                for mask, flag in (
                    (is_first & ~was_emitted, False),
                    (is_duplicate & mark_run_starts(seeds, keys), True),
                ):
                    flags = np.full(mask.sum(), flag)
                    yield pa.record_batch(
                        {"key": keys[mask], "seed": seeds[mask], "known": flags}
                    )
                emitted_seeds = seeds[is_first & is_duplicate]

        texts = docs.select(row_key().alias("key"), "text")
        seeds = map_batches(texts, emit_seeds, "key long, seed long, known boolean")
        seed_count = F.count("*").over(
            Window.partitionBy("seed", F.when(F.col("known"), F.col("key")))
        )
        duplicate_seeds = seeds.withColumn("holders", seed_count).filter(
            "known OR holders > 1"
        )
        truncated_seeds = duplicate_seeds.selectExpr(
            "key", "CAST(shiftright(shiftleft(seed, 32), 32) AS int) AS seed"
        )
        return (
            truncated_seeds.repartition("key").groupBy("key").agg(F.collect_set("seed"))
        )

    def _suffixes(
        self, texts, keys, doc_ids, duplicate_seeds, assign_groups
    ) -> Iterator[pa.RecordBatch]:
        keys = keys.to_numpy()
        doc_ids = doc_ids.cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        tokens = self.tokenize(texts)
        candidates = self.anchors(tokens)
        candidates = candidates.take(
            np.isin(
                candidates.seed.astype(np.int32), duplicate_seeds.flatten().to_numpy()
            )
        )
        for offset in range(0, len(candidates.text), _SUFFIX_BATCH_SIZE):
            anchors = candidates.take(slice(offset, offset + _SUFFIX_BATCH_SIZE))
            contexts = tokens.excerpts(anchors.first, anchors.stop)
            retained_idx, tails = _prune_periodic_anchors(anchors, contexts)
            anchors = anchors.take(retained_idx)
            groups, is_shared = assign_groups(
                tokens, anchors.place, anchors.lots(tokens, keys)
            )
            columns = {
                "key": keys[anchors.text],
                "doc_id": doc_ids[anchors.text],
                "start": anchors.first - tokens.bounds[anchors.text],
                "lead": anchors.place - anchors.first,
                "tail": tails,
                "shared": is_shared,
                "group": groups.astype(np.int32),
                "seed": anchors.seed.astype(np.int32),
                "context": contexts.take(retained_idx),
            }
            yield pa.record_batch(columns, schema=SUFFIX_SCHEMA)


def _prune_periodic_anchors(
    anchors: Anchors, contexts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Keep two anchors per run of identical contexts in periodic text; the second one's tail covers the rest."""
    is_run_start = mark_run_starts(anchors.text, anchors.place - anchors.first)
    is_run_start[1:] |= pc.not_equal(contexts[1:], contexts[:-1]).to_numpy(
        zero_copy_only=False
    )
    is_run_start[1:] |= anchors.first[1:] > anchors.stop[:-1]
    retained_idx = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    last_idx = np.append(retained_idx[1:], len(is_run_start)) - 1
    return retained_idx, anchors.stop[last_idx] - anchors.stop[retained_idx]


def search_groups(suffixes: DataFrame, search: Callable, chunk_size: int) -> DataFrame:
    """Partition by group and run `search` (SUFFIX_SCHEMA to MATCH_SCHEMA) on chunks of at most `chunk_size` rows."""

    def search_partition(batches):
        for chunk in _iter_chunks(batches, chunk_size):
            yield from search(chunk)

    n_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = suffixes.repartitionById(
        n_partitions, F.col("group")
    ).sortWithinPartitions("group", "seed")
    return map_batches(partitioned, search_partition, MATCH_SCHEMA)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most `chunk_size` suffixes at a time, regardless of group size. Mark seeds that span chunks `shared`."""

    def mark_shared(table: pa.Table, boundary_seeds: list[int]) -> pa.RecordBatch:
        is_shared = pc.or_(
            table["shared"],
            pc.is_in(table["seed"], pa.array(boundary_seeds, pa.int32())),
        )
        return pa.concat_batches(
            table.drop_columns("shared").append_column("shared", is_shared).to_batches()
        )

    buffered, prev_boundary_seeds = [], []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > chunk_size:
            last_seed, next_seed = table["seed"].slice(chunk_size - 1, 2).to_pylist()
            next_boundary_seeds = [last_seed] if last_seed == next_seed else []
            yield mark_shared(
                table.slice(0, chunk_size), prev_boundary_seeds + next_boundary_seeds
            )
            table, prev_boundary_seeds = table.slice(chunk_size), next_boundary_seeds
        buffered = table.to_batches()
    if sum(map(len, buffered)):
        yield mark_shared(pa.Table.from_batches(buffered), prev_boundary_seeds)


def build_match_batch(
    suffixes: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build MATCH_SCHEMA rows from context-relative ranges: confirmed duplicates, or candidate `windows` if given."""
    key, doc_id, offset, tail = (
        suffixes[name].to_numpy()[row_idx]
        for name in ("key", "doc_id", "start", "tail")
    )
    windows = pa.nulls(len(row_idx), pa.binary()) if windows is None else windows
    columns = {
        "key": key,
        "doc_id": doc_id,
        "start": offset + starts,
        "end": offset + stops + tail,
        "window": windows,
    }
    return pa.record_batch(columns, schema=MATCH_SCHEMA)


def match_window_spec() -> WindowSpec:
    """Partition candidates by `window` (one row per group), and confirmed duplicates by `key` to avoid skew."""
    return Window.partitionBy("window", F.when(F.col("window").isNull(), F.col("key")))


def merge_spans(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Merge overlapping and adjacent spans within each text.

    Returns the global start and stop token offsets of the merged spans, each text's merged spans as
    SPANS_TYPE, and the number of tokens they cover in each text.
    """
    text_idx, flat_spans = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
    # Leave a one-position gap between texts so that spans never merge across a text boundary.
    shift = bounds[text_idx] + text_idx
    starts, stops = (
        flat_spans.field(name).to_numpy() + shift for name in ("start", "end")
    )
    order = np.argsort(starts)
    text_idx, starts, stops = (
        text_idx[order],
        starts[order],
        np.maximum.accumulate(stops[order]),
    )
    is_span_start = starts > np.concatenate([[-1], stops])[:-1]
    text_idx = text_idx[is_span_start]
    starts, stops = (
        starts[is_span_start] - text_idx,
        stops[np.roll(is_span_start, -1)] - text_idx,
    )

    local_offsets = [
        (offsets - bounds[text_idx]).astype(np.int32) for offsets in (starts, stops)
    ]
    merged = to_list_array(
        pa.StructArray.from_arrays(local_offsets, ["start", "end"]),
        np.searchsorted(text_idx, np.arange(len(bounds))),
    )
    return (
        starts,
        stops,
        merged,
        np.bincount(text_idx, stops - starts, len(spans)).astype(np.int64),
    )


def remove_ranges(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove sorted, disjoint byte ranges and return the remaining bytes with the updated text boundaries."""
    sizes = np.diff(
        np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
    )
    n_removed = np.concatenate([[0], np.cumsum(stops - starts)])
    return (
        data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)],
        bounds - n_removed[np.searchsorted(starts, bounds)],
    )


def to_padded_matrix(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix whose row `i` holds `lengths[i]` values from offset `starts[i]`, zero-padded to `width`."""
    matrix = np.lib.stride_tricks.sliding_window_view(
        np.pad(values, (0, width)), width
    )[starts]
    matrix[np.arange(width) >= lengths[:, None]] = 0
    return matrix


def count_leading_true(mask: np.ndarray) -> np.ndarray:
    """Count the leading True values in each row of a boolean matrix."""
    return np.pad(mask, ((0, 0), (0, 1))).argmin(axis=1)
