"""Link counts and connected components from block-wise comparisons, without materializing the full edge list.

Exact duplicates collapse into one *node*. Nodes are split into *blocks* of bounded size, and a *tile* compares two
blocks, or a block with itself. A tile emits one row per linked node, so a dense cluster costs no more rows than a chain.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import iter_groups, map_batches
from fleetledger.operators.components import connected_components
from fleetledger.operators.skew import SizedJoinTable, salted_join
from fleetledger.sources.scratch import materialize, materialize_with_shuffle_cleanup


def collapse_duplicates(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per non-null `node`, with its row count (`copies`) and its `first` member by (`id`, `key`)."""
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias(
        "first"
    )
    return (
        members.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), first, *aggregates)
    )


def compare_tiles(
    candidates: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Compare each node's `block` with the blocks in its `partners` array.

    `compare` takes two blocks and returns a boolean matrix of the linked row pairs. `candidates` must also
    have `node`, `copies` and any columns `compare` reads. The result has one row per tile and linked `node`,
    with `n_links` (links to copies of other nodes) and `root` (its component's root within the tile).
    """

    def compare_partition(batches):
        for tile in iter_groups(batches, ["low", "high"]):
            is_left = tile["block"].to_numpy() == tile["low"].to_numpy()
            is_right = tile["block"].to_numpy() == tile["high"].to_numpy()
            if not (is_left.any() and is_right.any() and len(tile) > 1):
                continue
            left, right = (
                (tile, tile)
                if is_right.all()
                else (tile.filter(is_left), tile.filter(is_right))
            )
            left_idx, right_idx = np.nonzero(
                np.triu(compare(left, right), 1)
                if left is right
                else compare(left, right)
            )
            if len(left_idx):
                yield _summarize_tile(
                    tile,
                    np.flatnonzero(is_left)[left_idx],
                    np.flatnonzero(is_right)[right_idx],
                )

    exploded = candidates.withColumn("partner", F.explode("partners"))
    tiled = exploded.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    # Comparing costs far more per byte than shuffling, so small partitions must not be coalesced.
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        tiled.drop("partners", "partner")
        .repartition(n_partitions, "low", "high")
        .sortWithinPartitions("low", "high")
    )
    return materialize_with_shuffle_cleanup(
        map_batches(
            partitioned, compare_partition, "node binary, root binary, n_links long"
        )
    )


def _summarize_tile(
    tile: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = np.arange(len(tile))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    linked_idx = np.flatnonzero(link_counts)
    nodes = tile["node"]
    columns = [
        nodes.take(linked_idx),
        nodes.take(roots[linked_idx]),
        link_counts[linked_idx].astype(np.int64),
    ]
    return pa.record_batch(columns, names=["node", "root", "n_links"])


def link_cores(cores: DataFrame) -> DataFrame:
    """Convert rows of `core`, `node` and `copies` to the `compare_tiles` output schema, treating each core as a clique."""
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return (
        SizedJoinTable(totals)
        .join(cores, ["core"])
        .selectExpr("node", "root", "total - copies AS n_links")
    )


def find_connected_components(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return each `node` with its link count per copy (`n_links`) and the `first` member of its connected component."""
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(tile_links, "node", "root")
    linked_nodes = materialize(
        components.join(link_counts, "node").join(nodes.select("node", "first"), "node")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    with_representatives = salted_join(
        linked_nodes.drop("first"), representatives, ["component"]
    )
    columns = (
        "node",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(leader, first) AS first",
    )
    return materialize(
        nodes.join(with_representatives, "node", "left").selectExpr(*columns)
    )


def assign_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each member's `id`, `n_links` and `class_id`. A member with a null `node` is a singleton component."""
    joined = salted_join(members.select("id", "node"), components, ["node"], "left")
    return joined.selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(first.id, id) AS class_id"
    )
