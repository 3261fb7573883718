"""Tests for source mixing by Poisson resampling: the quantile function, source proportions and output order."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from fleetledger.llm import mixing
from fleetledger.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings


def skewed_documents(spark):
    sources = ["big"] * 8_100 + ["small"] * 900 + [None] * 200
    return make_documents(
        spark, ["ab" if source else "abcd" for source in sources], sources=sources
    )


def get_group_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(row["text"])
    return dict(sizes)


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.01, 0.36, 0.37, 0.9, 0.999999)
        for mean in (1e-6, 0.3, 1.0, 7.5, 120.0, 5e3)
    ]
    quantiles_df = spark.createDataFrame(cases, "p double, mean double").select(
        poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


def test_source_proportions_match_weights(spark):
    actual = collect_rows(
        mix_sources(
            skewed_documents(spark), {"small": 3, None: 1, "absent": 5}, epochs=2
        )
    )
    assert get_group_sizes(actual) == pytest.approx(
        {"small": 28_200, None: 9_400}, rel=0.06
    )


def test_default_weights_are_sqrt_of_source_size_and_copy_counts_are_poisson(spark):
    actual = collect_rows(mix_sources(skewed_documents(spark)))
    assert get_group_sizes(actual) == pytest.approx(
        {"big": 12_086, "small": 4_029, None: 2_686}, rel=0.1
    )
    rate = 12_086 / 16_200
    copy_histogram = Counter(
        Counter(row["doc_id"] for row in actual if row["source"] == "big").values()
    )
    expected = [8_100 * math.exp(-rate) * rate**k / math.factorial(k) for k in (1, 2)]
    assert [copy_histogram[1], copy_histogram[2]] == pytest.approx(expected, rel=0.1)


def test_output_order_is_global_and_depends_only_on_seed(
    spark, monkeypatch, tiny_parts
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_rows(mix_sources(skewed_documents(spark)))
    assert [row["shuffle_key"] for row in actual] == sorted(
        {row["shuffle_key"] for row in actual}
    )
    assert actual != collect_rows(mix_sources(skewed_documents(spark), seed=1))
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert actual == collect_rows(mix_sources(skewed_documents(spark).repartition(5)))


def test_small_source_with_large_weight_is_fully_upsampled(spark):
    docs = make_documents(
        spark, ["x" * 5_000_000, "y" * 1_000], sources=["long", "tiny"]
    )
    copy_indices = sorted(
        row["copy"] for row in collect_rows(mix_sources(docs, {"tiny": 1}))
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(5_001, rel=0.06)


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_documents(
        spark,
        ["same", "same", None, "", "", "x"],
        [1, 1, 2, 3, 4, None],
        ["a"] * 4 + ["blank", "a"],
    )
    mixed_df = mix_sources(with_conflicting_columns(docs), epochs=30)
    copy_counts = to_multiset(mixed_df.select("doc_id", "copy"))
    assert {(doc_id, n_rows) for (doc_id, _), n_rows in copy_counts.items()} == {
        (1, 2),
        (2, 1),
        (3, 1),
        (None, 1),
    }
    assert_input_columns_preserved(
        collect_rows(mixed_df), {"rate", "copy", "shuffle_key"}
    )
    assert (
        collect_rows(mix_sources(make_documents(spark, [])))
        == collect_rows(mix_sources(docs, {}))
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(make_documents(spark, []), {"web": -1})
