"""Find the cores of large near-duplicate clusters: texts guaranteed to match each other without pairwise comparison.

Jaccard distance (1 - similarity) obeys the triangle inequality, so texts within half the distance threshold of one
shingle set are within the threshold of each other. The set used is the cluster's *centre*: the shingles found
in most of its texts. A poor centre only shrinks the core; it never causes a false or missed match.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.batches import append_columns, to_list_array
from fleetledger.llm.words import build_shingle_sets
from fleetledger.operators.skew import SizedJoinTable
from fleetledger.sources.scratch import materialize_with_shuffle_cleanup

# Approximate number of texts sampled per cluster to compute its centre by majority vote.
NUM_VOTERS = 32


def find_cores(
    clusters_df: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return each `node` in a core with the hash of its `centre`. Clusters with identical centres share one core.

    `clusters_df` has one row per `node`, with `text`, `home` (cluster id) and `n_nodes` (size). It is read twice.
    """

    def compute_shingles(texts):
        shingles, offsets = build_shingle_sets(texts, shingle_size)
        return [to_list_array(shingles.view(np.int64), offsets)]

    def add_shingles(df: DataFrame) -> DataFrame:
        return append_columns(
            df, ["text"], compute_shingles, "shingles array<long>", drop=["text"]
        )

    sample_df = clusters_df.filter(F.pmod(F.xxhash64("node"), "n_nodes") < NUM_VOTERS)
    sized_sample_df = sample_df.select(
        "home", "text", F.count("*").over(Window.partitionBy("home")).alias("n_voters")
    )
    shingles_df = add_shingles(sized_sample_df).select(
        "home", "n_voters", F.explode("shingles").alias("shingle")
    )
    majority_df = (
        shingles_df.groupBy("home", "n_voters", "shingle")
        .count()
        .filter("2 * count > n_voters")
    )
    centres_df = majority_df.groupBy("home").agg(
        F.sort_array(F.collect_list("shingle")).alias("usual")
    )

    joined_df = SizedJoinTable(
        centres_df.withColumn("centre", F.xxhash64("usual"))
    ).join(add_shingles(clusters_df), ["home"])
    # At Jaccard similarity s, the intersection size is s / (1 + s) times the sum of the two set sizes.
    core_threshold = (1 + threshold) / 2
    min_overlap = (
        core_threshold / (1 + core_threshold) * (F.size("shingles") + F.size("usual"))
    )
    cores_df = joined_df.filter(
        F.size(F.array_intersect("shingles", "usual")) > min_overlap
    )
    return materialize_with_shuffle_cleanup(cores_df.select("node", "centre"))
