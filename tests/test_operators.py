"""Tests that skew-aware operators match their standard Spark equivalents and spread hot keys across partitions."""

import random
import re

import pytest

from fleetledger.operators import skew
from fleetledger.operators.components import find_components_by_link
from fleetledger.operators.keys import DuplicateKeyError, require_unique_key
from fleetledger.operators.ordered import (
    SLICE_COLUMN,
    running_first,
    preceding_last,
    running_last,
    build_ordered_groups,
    running_row_number,
    preceding_sum,
    running_sum,
    with_running_aggregates,
)
from fleetledger.operators.skew import MIN_PART_ROWS_SETTING, find_hot_keys, salted_join
from fleetledger.sources.scratch import materialize, materialize_as_table
from tests.support import assert_same_rows, to_multiset, get_query_plan, settings

pytestmark = pytest.mark.usefixtures("tiny_parts")

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have the key 'hot' and a sixth have a null key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 400) END AS key",
        "IF(id % 7 = 0, NULL, id % 2) AS coarse",
        "IF(id % 101 < 3, id, NULL) AS sparse",
    )


def test_only_high_frequency_keys_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert set(to_multiset(skewed.filter(hot_keys.condition).select("key"))) == {
        ("hot",),
        (None,),
    }
    assert not find_hot_keys(skewed, ["id"])


@pytest.mark.parametrize("order", [["id"], ["coarse", "id"]])
def test_running_aggregates_match_standard_window(skewed, order):
    aggregates = {
        "place": running_row_number(),
        "total": running_sum("sparse"),
        "earlier": preceding_sum("sparse"),
        "earliest": running_first("sparse"),
        "latest": running_last("sparse"),
        "previous": preceding_last("sparse"),
    }
    groups = build_ordered_groups(skewed, ["key"], order)
    assert (
        max(to_multiset(groups.sliced.select("key", SLICE_COLUMN)).values())
        < NUM_ROWS / 12
    )
    assert_same_rows(
        to_multiset(groups.scan(**aggregates).rows()),
        to_multiset(with_running_aggregates(skewed, ["key"], order, **aggregates)),
    )


def test_planning_scales_to_thousands_of_hot_keys_and_slices(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 3000) AS key")
    # Size the slices for a large cluster, but execute with only a few tasks.
    cluster_conf = {
        MIN_PART_ROWS_SETTING: "5",
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
    }
    with settings(spark, cluster_conf):
        numbered = to_multiset(
            build_ordered_groups(df, ["key"], ["id"])
            .scan(place=running_row_number())
            .rows()
        )
    assert_same_rows(
        numbered,
        to_multiset(
            with_running_aggregates(df, ["key"], ["id"], place=running_row_number())
        ),
    )


@pytest.mark.parametrize("order", ["sparse", "id"])
def test_counts_duplicates_with_and_without_oversized_slices(skewed, order):
    counts = build_ordered_groups(
        skewed.union(skewed), ["key"], [order], count_copies=True
    ).rows()
    assert_same_rows(
        to_multiset(counts),
        to_multiset(skewed.union(skewed).groupBy("key", order).count()),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        to_multiset(salted_join(skewed, lookup_df, ["key"], how)),
        to_multiset(skewed.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "shape", ["copies in many partitions", "different rows in one partition"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, shape):
    df = skewed.select("key") if shape.startswith("copies") else skewed.coalesce(1)
    lookup_df = skewed.select("key").distinct().hint("merge")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = to_multiset(
            salted_join(df, lookup_df, ["key"]).selectExpr(
                "key", "spark_partition_id()"
            )
        )
    assert max(partition_counts.values()) < NUM_ROWS / 6


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_sized_join_matches_standard_join_with_and_without_broadcast(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("5", 3), (None, 4)], "key string, value int"
    )
    sized_table = skew.SizedJoinTable(lookup_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Broadcast" in get_query_plan(sized_table.join(skewed, ["key"]))
        ) == bool(broadcast_bytes)
    for how in ("left", "left_anti"):
        assert_same_rows(
            to_multiset(sized_table.join(skewed, ["key"], how)),
            to_multiset(skewed.join(lookup_df, "key", how)),
        )
    assert_same_rows(
        to_multiset(sized_table.matching(skewed, ["key"])),
        to_multiset(skewed.join(lookup_df, "key", "left_semi")),
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = [(node + step, node) for node in range(150) for step in (0, 1)]
    star = [(node, -1) for node in range(1000, 1200)]
    pairs = [(node, node // 2) for node in range(2000, 2010)]
    isolated = [(3000, -2), (3000, -2)]
    memberships = spark.createDataFrame(
        chain + star + pairs + isolated, "node bigint, link bigint"
    )
    members = {}
    components = find_components_by_link(memberships)
    assert not re.search("SinglePartition|Arrow", get_query_plan(components))
    for node, component in components.collect():
        members.setdefault(component, []).append(node)
    expected = [
        range(151),
        range(1000, 1200),
        *(range(node, node + 2) for node in range(2000, 2010, 2)),
    ]
    assert sorted(map(sorted, members.values())) == list(map(list, expected))


def test_materialized_table_resets_size_estimate_unlike_checkpoint(spark):
    def estimate_size_in_bytes(df):
        return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    joined = (
        spark.range(1000).join(spark.range(1000), "id").join(spark.range(1000), "id")
    )
    table = materialize_as_table(joined)
    assert (
        table.count() == 1000
        and estimate_size_in_bytes(table) < 10**5
        and estimate_size_in_bytes(materialize(joined)) > 10**9
    )


def test_duplicate_key_error_includes_table_name(spark):
    unique_df = spark.range(5)
    require_unique_key("id", first=unique_df, second=unique_df)
    with pytest.raises(DuplicateKeyError, match="id 4 occurs 2 times in second"):
        require_unique_key(
            "id", first=unique_df, second=unique_df.union(spark.range(4, 6))
        )
