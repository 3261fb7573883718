"""Jaccard similarity self-join over word shingles, using MinHash LSH with Bayesian pruning.

LSH banding generates candidate pairs. Their MinHash signatures are compared incrementally, and a pair is
pruned as soon as its posterior probability of reaching the threshold falls below a tolerance. The remaining
pairs are verified exactly (BayesLSH-Lite: Satuluri and Parthasarathy, 2012). In groups that span many blocks,
pairs guaranteed to match by the triangle inequality are counted without being compared (see `crowds`).
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    append_columns,
    sizes_to_offsets,
    flat_bytes,
    to_list_array,
    offsets_to_segment_ids,
    mark_run_starts,
    to_binary_array,
)
from fleetledger.llm.columns import row_key
from fleetledger.llm.crowds import find_cores
from fleetledger.llm.links import (
    assign_components,
    collapse_duplicates,
    compare_tiles,
    find_connected_components,
    link_cores,
)
from fleetledger.llm.words import mix64, build_shingle_sets
from fleetledger.operators.skew import SizedJoinTable, salted_join
from fleetledger.sources.scratch import materialize, materialize_with_shuffle_cleanup

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity threshold, LSH and blocking settings for the Jaccard join.

    With the defaults, LSH misses about 1 in 20,000 pairs that are exactly at the threshold, and far fewer
    above it. Blocks are capped at roughly `block_documents` documents or `block_shingles` shingles, and
    larger groups are compared block by block. That replicates each text to every block in its group, but
    finding the group's core costs a few extra passes, so core detection only runs on groups of at least
    `crowd_blocks` blocks. These three sizes do not affect which links are found, except that a core also
    links pairs that share no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_values: int = 5
    values_per_step: int = 25
    tolerance: float = 1e-5
    block_documents: int = 1_000
    block_shingles: int = 500_000
    crowd_blocks: int = 8

    @property
    def n_values(self) -> int:
        """The number of MinHash values per document."""
        return self.bands * self.band_values

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches in `n_compared` MinHash values for a pair to remain a candidate.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the similarity.
        Its mass above the threshold t equals the CDF of Binomial(n + 1, t) at m.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))


def jaccard_join(docs: DataFrame, config: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `config.threshold`.

    Returns one row per input row: `doc_id`, `n_links` (the number of other rows directly linked to it) and
    `class_id` (the smallest id in its connected component). Words are split on ASCII whitespace and are
    not normalized. Shingles are identified by 64-bit hashes.

    Texts are never truncated, and a text shorter than the shingle size is a single shingle. Null and blank
    texts have no links. Duplicate rows link to each other. `class_id` is null only if the component has no
    non-null id. Other columns are ignored, and empty input gives empty output.

    The cost is linear for exact duplicates, and for near duplicates within half the distance threshold of their
    group's typical text. Every other near duplicate is compared with its whole group, in tiles spread across tasks.
    """
    sketches = _compute_sketches(docs, config)
    return assign_components(
        sketches, _classes(docs, sketches, config)
    ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, breaking ties by hash.

    Rows are returned unchanged. Rows with null or blank text are deduplicated on id and text.
    """
    sketches = _compute_sketches(docs, config)
    representative_keys = (
        _classes(docs, sketches, config).select("first.key").distinct()
    )
    blank_keys = sketches.filter("node IS NULL").select("key").distinct()
    keyed_rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(
        representative_keys.union(blank_keys), "key", "left_semi"
    ).select("row.*")


def _compute_sketches(docs: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return each row's `id`, `key`, `node` (a digest of its shingles), `n_shingles` and LSH `buckets`, one per band."""

    def sketch_batch(texts):
        shingles, offsets = build_shingle_sets(texts, config.shingle_words)
        banded = _compute_minhashes(shingles, offsets, config.n_values).reshape(
            len(texts), config.bands, config.band_values
        )
        buckets = np.tile(
            mix64(np.arange(config.bands, dtype=np.uint64)), (len(texts), 1)
        )
        for values in np.moveaxis(banded, 2, 0):
            buckets = mix64(buckets + values)
        digests = [
            hashlib.sha256(shingles[a:b]).digest()[:16] if b > a else None
            for a, b in zip(offsets, offsets[1:])
        ]
        bucket_lists = to_list_array(
            buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * config.bands
        )
        return [pa.array(digests, pa.binary()), np.diff(offsets), bucket_lists]

    texts = docs.select(F.col("doc_id").alias("id"), row_key().alias("key"), "text")
    output_schema = "node binary, n_shingles long, buckets array<long>"
    return materialize(
        append_columns(texts, ["text"], sketch_batch, output_schema, drop=["text"])
    )


def _classes(docs: DataFrame, sketches: DataFrame, config: JaccardJoin) -> DataFrame:
    def shingle_batch(texts):
        shingles, offsets = build_shingle_sets(texts, config.shingle_words)
        signatures = _compute_minhashes(shingles, offsets, config.n_values).view(
            np.uint8
        )
        signature_offsets = np.arange(len(texts) + 1) * signatures.shape[1]
        return [
            to_binary_array(shingles.view(np.uint8), 8 * offsets),
            to_binary_array(signatures.ravel(), signature_offsets),
        ]

    nodes = materialize(
        collapse_duplicates(
            sketches, *(F.first(name).alias(name) for name in ("n_shingles", "buckets"))
        )
    )
    texts = docs.select(row_key().alias("key"), "doc_id", "text")
    grouped_nodes = _assign_groups(nodes, config)
    core_links = []
    large_groups = grouped_nodes.filter(F.col("n_blocks") >= config.crowd_blocks)
    if not large_groups.isEmpty():
        grouped_nodes = _separate_cores(grouped_nodes, large_groups, texts, config)
        core_links.append(
            link_cores(
                grouped_nodes.filter("in_core").selectExpr(
                    "home AS core", "node", "copies"
                )
            )
        )
    blocked_texts = _assign_blocks(grouped_nodes).join(
        texts.dropDuplicates(["key"]), "key"
    )
    shingled = append_columns(
        blocked_texts,
        ["text"],
        shingle_batch,
        "shingles binary, min_hashes binary",
        drop=["text"],
    )
    # Guard against key collisions. Putting this in the join condition would shuffle all texts a second time.
    candidates = shingled.filter("id <=> doc_id").drop("key", "id", "doc_id")

    steps = [
        *range(config.values_per_step, config.n_values, config.values_per_step),
        config.n_values,
    ]
    compare = partial(
        _compare_blocks,
        config.threshold,
        {n_compared: config.fewest_matches(n_compared) for n_compared in steps},
    )
    return find_connected_components(
        nodes,
        reduce(DataFrame.unionByName, core_links, compare_tiles(candidates, compare)),
    )


def _assign_groups(nodes: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return the nodes that share LSH `buckets`, with the smallest node hash in those buckets as group id (`home`).

    This puts most sets of near duplicates in a single group and block, so their shingles are shuffled only once.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.xxhash64("node")).alias("hub")
    )
    shared_buckets = materialize_with_shuffle_cleanup(
        salted_join(
            node_buckets, bucket_stats.filter("size > 1").drop("size"), ["bucket"]
        )
    )

    # The list is hashed into a salt, so its order must be deterministic across task retries.
    buckets = F.sort_array(F.collect_list("bucket")).alias("buckets")
    assignments = (
        shared_buckets.groupBy("node")
        .agg(F.min("hub").alias("home"), buckets)
        .withColumn("in_core", F.lit(False))
    )
    return _add_group_sizes(
        assignments.join(
            nodes.select("node", "first.key", "first.id", "copies", "n_shingles"),
            "node",
        ),
        config,
    )


def _add_group_sizes(grouped_nodes: DataFrame, config: JaccardJoin) -> DataFrame:
    """Add the node count (`n_nodes`) and required block count (`n_blocks`) of each node's group."""
    blocks_needed = F.greatest(
        F.count("*") / config.block_documents,
        F.sum("n_shingles") / config.block_shingles,
    )
    sizes = grouped_nodes.groupBy("home").agg(
        F.count("*").alias("n_nodes"), F.ceil(blocks_needed).alias("n_blocks")
    )
    return materialize(salted_join(grouped_nodes, sizes, ["home"]))


def _separate_cores(
    grouped_nodes: DataFrame,
    large_groups: DataFrame,
    texts: DataFrame,
    config: JaccardJoin,
) -> DataFrame:
    """Move the core of each large group into its own group and flag its nodes as `in_core`."""
    node_lookup = SizedJoinTable(
        large_groups.select("key", "id", "node", "home", "n_nodes")
    )
    matched = node_lookup.join(texts, ["key"]).filter("id <=> doc_id")
    group_texts = materialize_with_shuffle_cleanup(
        matched.select("node", "home", "n_nodes", "text").distinct()
    )
    with_centres = grouped_nodes.join(
        find_cores(group_texts, config.threshold, config.shingle_words), "node", "left"
    )
    regrouped = with_centres.withColumns(
        {"home": F.coalesce("centre", "home"), "in_core": F.col("centre").isNotNull()}
    )
    return _add_group_sizes(regrouped.drop("centre", "n_nodes", "n_blocks"), config)


def _assign_blocks(grouped_nodes: DataFrame) -> DataFrame:
    """Assign each node a `block` and its `partners`: the blocks in its buckets, excluding those of its own core.

    Every candidate pair outside a core is compared in exactly one tile. Buckets list *units* (a single block
    or a whole core), so the lists do not grow with the size of a core.
    """

    def block_index(count_col: str) -> Column:
        return F.pmod(F.hash("node"), count_col)

    def expand_to_blocks(unit: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), unit.n_blocks - 1),
            lambda index: F.xxhash64(unit.home, index),
        )

    single_block = F.struct(
        F.xxhash64("home", block_index("n_blocks")).alias("home"),
        F.lit(1).cast("long").alias("n_blocks"),
    )
    with_units = grouped_nodes.withColumn(
        "unit",
        F.when(F.col("in_core"), F.struct("home", "n_blocks")).otherwise(single_block),
    )
    block = F.xxhash64("unit.home", block_index("unit.n_blocks")).alias("block")
    node_buckets = with_units.select(
        "node",
        "key",
        "id",
        "copies",
        block,
        "unit",
        "in_core",
        F.explode("buckets").alias("bucket"),
    )
    bucket_units = node_buckets.groupBy("bucket").agg(
        F.collect_set("unit").alias("units")
    )

    candidate_units = F.when(
        F.col("in_core"), F.array_remove("units", F.col("unit"))
    ).otherwise(F.col("units"))
    partner_units = F.array_distinct(F.flatten(F.collect_list(candidate_units)))
    by_node = salted_join(node_buckets, bucket_units, ["bucket"]).groupBy(
        "node", "key", "id", "copies", "block"
    )
    return by_node.agg(
        F.flatten(F.transform(partner_units, expand_to_blocks)).alias("partners")
    ).filter("size(partners) > 0")


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    hash_params = (
        mix64(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(n_hashes, 2)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    shingles32 = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    signatures = np.zeros((len(offsets) - 1, n_hashes), np.uint32)
    for i, (mask, factor) in enumerate(hash_params):
        signatures[non_empty, i] = np.minimum.reduceat(
            (shingles32 ^ mask) * (factor | np.uint32(1)), starts
        )
    return signatures


def _compare_blocks(
    threshold: float,
    min_matches: dict[int, int],
    left: pa.RecordBatch,
    right: pa.RecordBatch,
) -> np.ndarray:
    signatures = (
        flat_bytes(side["min_hashes"])[0].view(np.uint32).reshape(len(side), -1)
        for side in (left, right)
    )
    left_idx, right_idx = _prune_candidates(*signatures, min_matches, left is right)
    linked = np.zeros((len(left), len(right)), bool)
    if len(left_idx):
        (rows, row_inverse), (columns, column_inverse) = (
            np.unique(side, return_inverse=True) for side in (left_idx, right_idx)
        )
        similarity = _pairwise_jaccard(
            left["shingles"].take(rows), right["shingles"].take(columns)
        )
        linked[left_idx, right_idx] = (
            similarity[row_inverse, column_inverse] >= threshold
        )
    return linked


def _prune_candidates(
    left: np.ndarray, right: np.ndarray, min_matches: dict[int, int], same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs with at least `min_matches[n]` matches in their first n MinHash values, for every n."""
    steps = list(min_matches)
    matches = np.zeros((len(left), len(right)), np.int16)
    for i in range(steps[0]):
        matches += left[:, i, None] == np.ascontiguousarray(right[:, i])
    is_candidate = matches >= min_matches[steps[0]]
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if same_block else is_candidate
    )
    matches = matches[left_idx, right_idx]
    for start, end in zip(steps, steps[1:]):
        if not len(left_idx):
            break
        for i in range(start, end):
            matches += left[:, i][left_idx] == right[:, i][right_idx]
        is_candidate = matches >= min_matches[end]
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        matches = matches[is_candidate]
    return left_idx, right_idx


def _pairwise_jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the exact Jaccard similarity of every left and right set by multiplying their incidence matrices."""
    sides = [
        (data.view(np.uint64), offsets // 8)
        for data, offsets in map(flat_bytes, (left, right))
    ]
    sort_orders = [np.argsort(shingles) for shingles, _ in sides]
    sorted_shingles = [
        shingles[order] for (shingles, _), order in zip(sides, sort_orders)
    ]
    common = np.intersect1d(
        *(shingles[mark_run_starts(shingles)] for shingles in sorted_shingles),
        assume_unique=True,
    )

    def iter_incidence_matrices(shingles, set_ids, n_sets):
        for start in range(0, len(common), _SHINGLE_BATCH_SIZE):
            batch = common[start : start + _SHINGLE_BATCH_SIZE]
            span = slice(
                np.searchsorted(shingles, batch[0]),
                np.searchsorted(shingles, batch[-1], "right"),
            )
            column = np.searchsorted(batch, shingles[span])
            in_batch = batch[column] == shingles[span]
            matrix = np.zeros((n_sets, len(batch)), np.float32)
            matrix[set_ids[span][in_batch], column[in_batch]] = 1
            yield matrix

    set_ids = [
        offsets_to_segment_ids(offsets)[order]
        for (_, offsets), order in zip(sides, sort_orders)
    ]
    intersection_sizes = np.zeros((len(left), len(right)))
    for left_matrix, right_matrix in zip(
        *map(iter_incidence_matrices, sorted_shingles, set_ids, (len(left), len(right)))
    ):
        intersection_sizes += left_matrix @ right_matrix.T
    return intersection_sizes / (
        np.add.outer(*(np.diff(offsets) for _, offsets in sides)) - intersection_sizes
    )
