"""Near-duplicate detection on embeddings: cluster, compare within clusters, and keep one vector per component.

Spherical k-means partitions the unit sphere into cells (as in SemDeDup: Abbas et al., 2023). Vectors near a boundary
are also assigned to neighbouring cells so that close pairs are still compared. A dense cluster of near-duplicates
attracts a centre, and vectors within half the threshold angle of it all match, so they need no pairwise dot products.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import (
    append_columns,
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
)
from fleetledger.llm.links import (
    assign_components,
    collapse_duplicates,
    compare_tiles,
    find_connected_components,
    link_cores,
)
from fleetledger.operators.skew import SizedJoinTable
from fleetledger.sources.scratch import materialize

SAMPLES_PER_CENTRE = 32
_PRODUCT_BATCH_SIZE = 1 << 22
# Well above the rounding error of a cosine similarity computed against a float32 centre.
_ROUNDING_TOLERANCE = 1e-5
_NO_CELL = -1


@dataclass(frozen=True)
class CellIndex:
    """Configuration for partitioning vectors into k-means cells.

    One cell is created per `cell_size` distinct vectors. If that needs more than `max_centres` centres, cells are
    subdivided level by level with k-means on the residuals. All centres are fitted in `iterations` passes over
    one sample of at most SAMPLES_PER_CENTRE * `max_centres` vectors, the only data collected to the driver.
    Each vector probes up to `probes` centres per level, and each cell is compared in blocks of about
    `block_size` vectors, regardless of its size.
    """

    cell_size: int = 256
    probes: int = 3
    max_centres: int = 4_096
    iterations: int = 10
    block_size: int = 1_024


def dedup_embeddings(
    vectors_df: DataFrame, threshold: float = 0.95, index: CellIndex = CellIndex()
) -> DataFrame:
    """Match vectors that share a cell and have a double-precision cosine similarity of at least `threshold`.

    Takes `vec_id` and `embedding`, and returns one row per input row: `vec_id`, `n_links` (the number of other
    rows it matches directly), `component_id` (the smallest id in its connected component) and `kept`
    (whether `vec_id` equals `component_id`).

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of different
    dimensions never match. Duplicate rows match each other and get the same result. `component_id` is null only
    if every id in the component is null. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    input_df = vectors_df.select(
        F.col("vec_id").alias("id"), F.lit(0).alias("key"), "embedding"
    )
    members_df = append_columns(
        input_df, ["embedding"], _hash_embeddings, "node binary"
    )
    nodes_df = materialize(
        collapse_duplicates(members_df, F.first("embedding").alias("embedding"))
    )
    assign_cells = partial(
        _assign_cells, _fit_levels(nodes_df, index, threshold), index.probes, threshold
    )
    output_ddl = "cells array<long>, core boolean"
    assigned_df = materialize(
        append_columns(nodes_df.drop("first"), ["embedding"], assign_cells, output_ddl)
    )
    matches_df = compare_tiles(
        _assign_blocks(assigned_df, index.block_size),
        partial(_compare_blocks, threshold),
    )
    cores_df = assigned_df.filter("core").selectExpr(
        "cells[0] AS core", "node", "copies"
    )
    components_df = find_connected_components(
        nodes_df, matches_df.unionByName(link_cores(cores_df))
    )
    return assign_components(members_df, components_df).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def spherical_k_means(
    unit_vectors: np.ndarray, n_cells: int, iterations: int
) -> np.ndarray:
    """Fit unit-norm centres to unit vectors given in random order. An empty cluster keeps its previous centre."""
    centres = unit_vectors[:n_cells].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centres)
        np.add.at(
            sums, _find_nearest_centres(unit_vectors, centres, 1)[:, 0], unit_vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    return centres


def _fit_levels(
    nodes_df: DataFrame, index: CellIndex, threshold: float
) -> list[np.ndarray]:
    """Fit the k-means centres for each level of the index."""
    n_nodes = nodes_df.count()
    if not n_nodes:
        return [np.ones((1, 1), np.float32)]
    n_cells = math.ceil(n_nodes / index.cell_size)
    n_levels = max(1, math.ceil(math.log(n_cells, index.max_centres)))
    n_centres = math.ceil(n_cells ** (1 / n_levels))
    sample = _sample_directions(nodes_df, n_nodes, SAMPLES_PER_CENTRE * n_centres)
    levels = [
        _prune_close_centres(
            spherical_k_means(sample, n_centres, index.iterations), threshold
        )
    ]
    while len(levels) < n_levels:
        sample = _residual_directions(
            sample, levels[-1], _find_nearest_centres(sample, levels[-1], 1)
        )
        levels.append(spherical_k_means(sample[::-1], n_centres, index.iterations))
    return levels


def _sample_directions(nodes_df: DataFrame, n_nodes: int, n_samples: int) -> np.ndarray:
    # Hashes are uniformly distributed, so the smallest form an unbiased sample. Pre-filtering avoids sorting most rows.
    sample_df = (
        nodes_df.filter(
            F.pmod(F.xxhash64("node"), F.lit(n_nodes)) < 2 * n_samples + 100
        )
        .orderBy("node")
        .limit(n_samples)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    dim = int(np.median(pc.list_value_length(sample)))
    batch_size = max(1, _PRODUCT_BATCH_SIZE // (4 * dim))
    batches = (
        _to_unit_vectors(sample[start : start + batch_size], dim)
        for start in range(0, len(sample), batch_size)
    )
    return np.concatenate([batch.astype(np.float32) for batch in batches])


def _double_angle_cosine(cosine: float) -> float:
    return 2 * cosine**2 - 1


def _prune_close_centres(centres: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centres within twice the threshold angle of an earlier one, to avoid splitting near-duplicate clusters."""
    keep_mask = np.ones(len(centres), bool)
    for i, centre in enumerate(centres):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centres[i + 1 :] @ centre < _double_angle_cosine(
                threshold
            )
    return centres[keep_mask]


def _assign_cells(
    levels: list[np.ndarray], n_probes: int, threshold: float, embeddings: pa.Array
) -> list:
    """Return each vector's nearest cells that could contain a match, and whether it is in the core of its only cell."""
    centres = levels[0]
    unit_vectors = _to_unit_vectors(embeddings, centres.shape[1])
    cells = _find_nearest_centres(unit_vectors, centres, n_probes)
    cosines = np.einsum("vd,vpd->vp", unit_vectors, centres[cells])
    centre_distances = np.linalg.norm(centres[cells[:, :1]] - centres[cells], axis=2)
    cells[
        cosines[:, :1] - cosines
        > centre_distances * math.sqrt(1 - threshold**2) + _ROUNDING_TOLERANCE
    ] = _NO_CELL

    is_near_centre = (
        cosines[:, 0] >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    )
    has_expected_dim = pc.list_value_length(embeddings).to_numpy() == centres.shape[1]
    is_core = is_near_centre & has_expected_dim & (cells[:, 1:] == _NO_CELL).all(axis=1)
    if len(levels) > 1:
        # Residuals near a centre are mostly noise, so those vectors are also compared in the top-level cell.
        coarse_cells = np.where(
            cosines >= _double_angle_cosine(threshold), cells, _NO_CELL
        )
        cells = np.hstack(
            [
                coarse_cells,
                np.where(
                    is_core[:, None],
                    _NO_CELL,
                    _assign_subcells(unit_vectors, cells, levels, n_probes),
                ),
            ]
        )
    return [
        to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]),
        is_core,
    ]


def _assign_subcells(
    unit_vectors: np.ndarray, cells: np.ndarray, levels: list[np.ndarray], n_probes: int
) -> np.ndarray:
    """Assign vectors to subcells of their cells. Subcell ids start after the top-level cell ids."""
    residuals = unit_vectors
    centre_ids = cells
    paths = cells
    for coarse, fine in pairwise(levels):
        residuals = _residual_directions(residuals, coarse, centre_ids)
        centre_ids = _find_nearest_centres(residuals, fine, n_probes)
        paths = paths.reshape(-1, 1) * len(fine) + centre_ids
    return np.where(paths < 0, _NO_CELL, paths + len(levels[0])).reshape(
        len(unit_vectors), -1
    )


def _residual_directions(
    unit_vectors: np.ndarray, centres: np.ndarray, centre_ids: np.ndarray
) -> np.ndarray:
    """Return the normalized orthogonal residual of each vector with respect to each of its assigned centres."""
    repeated = np.repeat(unit_vectors, centre_ids.shape[1], axis=0)
    centres = centres[centre_ids.ravel()]
    return _l2_normalize(
        repeated - (repeated * centres).sum(axis=1, keepdims=True) * centres
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )


def _assign_blocks(assigned_df: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector and cell, with its `block` and the `partners` blocks to compare it against.

    Core blocks have negative indices and are not compared with each other.
    """
    exploded_df = assigned_df.withColumn(
        "cell", F.explode(F.array_remove("cells", _NO_CELL))
    )
    block_counts_df = exploded_df.groupBy("cell").agg(
        F.ceil(F.count_if("core") / block_size).alias("core_blocks"),
        F.ceil(F.count_if(~F.col("core")) / block_size).alias("outer_blocks"),
    )

    def block_key(block_index):
        return F.xxhash64("cell", F.size("embedding"), block_index)

    return (
        SizedJoinTable(block_counts_df.filter("outer_blocks > 0"))
        .join(exploded_df, ["cell"])
        .withColumns(
            {
                "block": block_key(
                    F.expr(
                        "IF(core, -1 - pmod(hash(node), core_blocks), pmod(hash(node), outer_blocks))"
                    )
                ),
                "partners": F.transform(
                    F.expr("sequence(IF(core, 0, -core_blocks), outer_blocks - 1)"),
                    block_key,
                ),
            }
        )
    )


def _find_nearest_centres(
    unit_vectors: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centres))
    centre_ids = np.empty((len(unit_vectors), k), np.int64)
    batch_size = max(1, _PRODUCT_BATCH_SIZE // len(centres))
    for start in range(0, len(unit_vectors), batch_size):
        cosines = unit_vectors[start : start + batch_size] @ centres.T
        for rank in range(k):
            centre_ids[start : start + batch_size, rank] = nearest = cosines.argmax(
                axis=1
            )
            cosines[np.arange(len(nearest)), nearest] = -np.inf
    return centre_ids


def _flatten_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all elements as a flat float64 array, with nulls as NaN, and the vector offsets."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values, sizes_to_offsets(
        pc.list_value_length(embeddings).fill_null(0).to_numpy()
    )


def _hash_embeddings(embeddings: pa.Array) -> list[pa.Array]:
    """Hash each embedding for exact deduplication. Null, empty, zero and non-finite vectors get a null hash."""
    values, offsets = _flatten_embeddings(embeddings)
    vectors = np.split(values, offsets[1:-1])
    digests = [
        hashlib.sha256(v).digest()[:16] if v.any() and np.isfinite(v).all() else None
        for v in vectors
    ]
    return [pa.array(digests, pa.binary())]


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert valid embeddings to a matrix of unit vectors with `dim` columns.

    Vectors of another dimension are wrapped around or zero-padded, which only affects cell assignment.
    """
    values, offsets = _flatten_embeddings(embeddings)
    row_ids = offsets_to_segment_ids(offsets)
    # Scaling by a power of two is lossless and keeps the squares within floating-point range.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][row_ids]
    )
    flat_indices = row_ids * dim + (np.arange(len(values)) - offsets[row_ids]) % dim
    return _l2_normalize(
        np.bincount(flat_indices, values, len(embeddings) * dim).reshape(-1, dim)
    )


def _compare_blocks(
    threshold: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    dim = len(left["embedding"][0])
    is_match = (
        _to_unit_vectors(left["embedding"], dim)
        @ _to_unit_vectors(right["embedding"], dim).T
        >= threshold
    )

    # Count a pair that shares several cells only in the lowest-numbered one.
    left_indices, right_indices = np.nonzero(is_match)
    left_cells, right_cells = (
        side["cells"].flatten().to_numpy().reshape(len(side), -1).T
        for side in (left, right)
    )
    for left_probe in left_cells:
        in_earlier_cell = (
            (left_probe != _NO_CELL) & (left_probe < left["cell"].to_numpy())
        )[left_indices]
        rows = left_indices[in_earlier_cell]
        columns = right_indices[in_earlier_cell]
        for right_probe in right_cells:
            is_match[rows, columns] &= left_probe[rows] != right_probe[columns]
    return is_match
