"""Tests for the Jaccard join and embedding deduplication against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm import links, queries
from fleetledger.llm.embedding_dedup import (
    CellIndex,
    dedup_embeddings,
    spherical_k_means,
)
from fleetledger.llm.jaccard_join import JaccardJoin, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    generate_random_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_rows, get_sample_folder


def compute_degrees_and_components(adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest node index in its connected component."""
    np.fill_diagonal(adjacency, True)
    components = np.arange(len(adjacency))
    previous = None
    while not np.array_equal(components, previous):
        components, previous = (
            np.where(adjacency, components, len(adjacency)).min(axis=1),
            components,
        )
    return list(zip((adjacency.sum(axis=1) - 1).tolist(), components.tolist()))


def brute_force_cluster_texts(texts):
    word_lists = [(text or "").encode().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
        for words in word_lists
    ]
    return compute_degrees_and_components(
        np.array(
            [
                [bool(a) and 5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets]
                for a in shingle_sets
            ]
        )
    )


def brute_force_cluster_vectors(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return compute_degrees_and_components(unit_vectors @ unit_vectors.T >= 0.95)


def create_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(table).repartition(3)


def generate_near_duplicate_clusters():
    """Generate a large cluster of borderline near duplicates, exact duplicates, a transitive chain and unique texts."""
    rng = random.Random(1)
    texts = (
        [generate_random_text(seed, 60) for seed in range(20)]
        + [generate_random_text(50, 30)] * 30
        + [None, "", " ", "two words", "two\nwords"]
    )
    for i in range(120):
        words = generate_random_text(60, 150).split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(150)] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [
        " ".join(generate_random_text(70, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        *(JaccardJoin(block_documents=16, crowd_blocks=n) for n in (2, 99)),
    ],
)
def test_jaccard_join_matches_brute_force_regardless_of_blocking(spark, join):
    texts = generate_near_duplicate_clusters()
    actual = collect_sorted_by_id(jaccard_join(make_documents(spark, texts), join))
    assert [
        (row["n_links"], row["class_id"]) for row in actual
    ] == brute_force_cluster_texts(texts)


def replace_word(text: str, position: int, replacement: str) -> str:
    words = text.split()
    words[position % len(words)] = replacement
    return " ".join(words)


def test_dense_clusters_get_exact_link_counts_without_pairwise_comparison(
    spark, tiny_parts, monkeypatch
):
    probe_counts = []

    def compare_tiles_spy(probes_df, compare):
        probe_counts.append(probes_df.selectExpr("explode(partners)").count())
        return links.compare_tiles(probes_df, compare)

    monkeypatch.setattr("fleetledger.llm.jaccard_join.compare_tiles", compare_tiles_spy)
    cluster_texts = [
        replace_word(generate_random_text(seed, 150), 7 * i, f"edit{i}")
        for seed in (1, 2)
        for i in range(200)
    ]
    outlier_texts = [
        replace_word(replace_word(cluster_texts[i], 40, "second"), 90, "third")
        for i in range(3)
    ]
    texts = cluster_texts + outlier_texts + cluster_texts[:5]
    docs = make_documents(spark, texts)
    actual = collect_sorted_by_id(
        jaccard_join(
            docs.union(docs.filter("doc_id = 407")), JaccardJoin(block_documents=10)
        )
    )
    assert [
        (row["n_links"], row["class_id"]) for row in actual
    ] == brute_force_cluster_texts([*texts, texts[407]])
    # Each cluster spans 20 blocks, so pairwise comparison would take 20 block probes per text.
    assert probe_counts[0] < 2 * len(texts)


def test_jaccard_query_matches_brute_force_on_sample_with_hot_keys_split(
    spark, tiny_parts
):
    folder = get_sample_folder("sf0.001")
    texts = [
        row["text"]
        for row in sorted(read_rows(folder, "documents"), key=lambda row: row["doc_id"])
    ]
    actual = collect_sorted_by_id(queries.near_duplicate_classes(spark, folder))
    assert [
        (row["n_links"], row["class_id"]) for row in actual
    ] == brute_force_cluster_texts(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = generate_random_text(1, 200_000)
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        long_text,
        f"{long_text} end",
        f"{long_text} {generate_random_text(2, 90_000)}",
    ]
    assert [
        row["class_id"]
        for row in collect_sorted_by_id(jaccard_join(make_documents(spark, texts)))
    ] == [0, 0, 2, 3, 3, 5]


def test_pruning_bounds_match_posterior_probability():
    join = JaccardJoin()
    grid = np.linspace(0, 1, 200_001)
    for n_compared in (25, 75, 125):
        min_matches = join.fewest_matches(n_compared)
        densities = [
            grid**matches * (1 - grid) ** (n_compared - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[grid >= join.threshold].sum() / density.sum()
            for density in densities
        )
        assert pruned_posterior < join.tolerance <= retained_posterior


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_random_text(1, 80)
    other_text = generate_random_text(2, 80)
    texts = [text, text, f"{text} more", other_text, other_text, None, None]
    ids = [5, 5, None, 5, 9, 7, 7]
    docs = with_conflicting_columns(make_documents(spark, texts, ids))
    expected = [
        (5, 2, 5),
        (5, 2, 5),
        (None, 2, 5),
        (5, 1, 5),
        (9, 1, 5),
        (7, 0, 7),
        (7, 0, 7),
    ]
    assert to_multiset(jaccard_join(docs)) == Counter(expected)

    deduped_rows = collect_rows(drop_near_duplicates(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduped_rows) == Counter(
        [(5, text), (5, other_text), (7, None)]
    )
    assert_input_columns_preserved(deduped_rows, set())


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(jaccard_join(make_documents(spark, []))) == []
    assert collect_rows(dedup_embeddings(create_embeddings_df(spark, []))) == []


def test_embedding_links_are_exact_when_vectors_are_assigned_to_every_cell(
    spark, tiny_parts
):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + rng.normal(scale=0.2, size=(150, 16))
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 4, 0.2)],
        ((0, 0), (0, 14)),
    )
    vectors = rng.permutation(
        np.vstack([cluster, arc, rng.normal(size=(100, 16)), *[cluster[:2]] * 20])
    ).astype("f")
    actual = collect_sorted_by_id(
        dedup_embeddings(
            create_embeddings_df(spark, vectors),
            index=CellIndex(cell_size=100, block_size=60),
        ),
        "vec_id",
    )
    assert [
        (row["n_links"], row["component_id"]) for row in actual
    ] == brute_force_cluster_vectors(vectors)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


@pytest.mark.parametrize("max_centres", [250, 16])
def test_embedding_recall_for_pairs_just_above_the_threshold(spark, max_centres):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(2_000, 64))
    vectors = np.vstack(
        [originals, originals + rng.normal(scale=0.31, size=originals.shape)]
    ).astype("f")
    index = CellIndex(cell_size=16, max_centres=max_centres)
    actual = collect_sorted_by_id(
        dedup_embeddings(create_embeddings_df(spark, vectors), index=index), "vec_id"
    )
    expected = [n_links for n_links, _ in brute_force_cluster_vectors(vectors)]
    assert all(row["n_links"] <= n_links for row, n_links in zip(actual, expected))
    assert sum(row["n_links"] for row in actual) >= 0.95 * sum(expected) > 2_000


@pytest.mark.parametrize("max_centres", [100, 5])
def test_dense_embedding_cluster_keeps_all_links_regardless_of_centroid_count(
    spark, max_centres
):
    rng = np.random.default_rng(3)
    noise = np.repeat([0.03, 0.2, 0.3], [1_200, 150, 150])[:, None] * rng.normal(
        size=(1_500, 64)
    )
    vectors = rng.permutation(
        np.vstack([rng.normal(size=64) + noise, rng.normal(size=(1_500, 64))])
    ).astype("f")
    index = CellIndex(cell_size=32, max_centres=max_centres, block_size=200)
    actual = collect_sorted_by_id(
        dedup_embeddings(create_embeddings_df(spark, vectors), index=index), "vec_id"
    )
    assert [
        (row["n_links"], row["component_id"]) for row in actual
    ] == brute_force_cluster_vectors(vectors)


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0, 0], [1, None, 3], [1, nan, 3], [1, inf, 3]] * 2
    valid_vectors = [
        [1, 2, 3],
        [1, 2, 3],
        [1e30, 2e30, 3e30],
        [1e-30, 2e-30, 3e-30],
        [1, 2, 3, 0],
        [-1, -2, -3],
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark,
            invalid_vectors + valid_vectors,
            [*range(12), 20, 20, None, 21, 22, 23],
        )
    )
    expected_linked = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert to_multiset(dedup_embeddings(embeddings_df)) == Counter(
        [(i, 0, i, True) for i in (*range(12), 22, 23)] + expected_linked
    )


def test_k_means_centroids_converge_to_mean_directions():
    angles = np.array([0.3, 1.2, -0.3, 1.8, 0.0, 1.5])
    centroids = spherical_k_means(
        np.column_stack([np.cos(angles), np.sin(angles)]), 2, 5
    )
    assert centroids == pytest.approx(np.array([[1, 0], [np.cos(1.5), np.sin(1.5)]]))
