"""Tests for the quality rules against the reference SQL and hand-computed values."""

import re

from fleetledger.llm import queries
from fleetledger.llm.quality_rules import (
    QUALITY_METRICS,
    SYMBOLS,
    QualityThresholds,
    apply_quality_rules,
)
from fleetledger.llm.reference_sql import QUALITY_RULES_SQL
from tests.llm.corpus import (
    assert_input_columns_preserved,
    assert_query_matches_sql,
    collect_sorted_by_id,
    make_documents,
    generate_random_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan, get_sample_folder


def test_query_matches_reference_sql_with_hot_keys_split(spark, tmp_path, tiny_parts):
    sample_docs = queries.read_corpus_table(
        spark, get_sample_folder("sf0.001"), "documents"
    )
    texts = [
        f"Page {i} of 90\n{generate_random_text(i, i % 30)}\n \nPAGE 1  of 2\r"
        for i in range(90)
    ] + [None, "", "\v", "a " * 6]
    edge_case_docs = make_documents(
        spark, texts, [None, *range(93)], [None, "hot", "hot"] * 31 + ["cold"]
    )
    docs = sample_docs.unionByName(edge_case_docs).unionByName(
        edge_case_docs.where("doc_id < 9")
    )
    assert_query_matches_sql(queries.quality_rules, docs, tmp_path, QUALITY_RULES_SQL)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f\n#é\u00a0😀 <\na b c d e f\n\n\n a b",
        "x x x x x x",
        "x x x x x",
        None,
    ]
    actual = [
        tuple(row[name] for name in QUALITY_METRICS)
        for row in collect_sorted_by_id(
            apply_quality_rules(make_documents(spark, texts))
        )
    ]
    assert actual == [
        (16, 19, 2, 1, 12),
        (6, 6, 0, 0, 6),
        (5, 5, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_boilerplate_is_removed_only_from_the_host_that_repeats_it(spark):
    banner = "We use cookies on all {} pages of this site, so please accept them"
    texts = [
        f"{banner.format(i)}\n{generate_random_text(i, 30)}\n\nend {generate_random_text(i, 3)}"
        for i in range(7)
    ] + [banner.format(0).upper()]
    actual = collect_sorted_by_id(
        apply_quality_rules(
            make_documents(spark, texts, sources=["other"] + ["shop"] * 7)
        )
    )
    assert [row["text"] for row in actual] == [
        texts[0],
        *(text.split("\n", 1)[1] for text in texts[1:7]),
        "",
    ]
    assert [(row["kept"], row["depleted"]) for row in actual] == [(True, False)] * 7 + [
        (False, True)
    ]
    assert not actual[7]["base_failed"]


def test_boilerplate_must_exceed_both_thresholds_and_duplicates_count_once(spark):
    texts = [f"menu\n{generate_random_text(i, 30)}" for i in range(6)] + [
        generate_random_text(9, 30)
    ] * 20
    docs = make_documents(spark, texts)
    assert [
        row["n_removed_lines"]
        for row in collect_sorted_by_id(apply_quality_rules(docs))
    ] == [1] * 6 + [0] * 20
    for thresholds in (
        QualityThresholds(max_line_documents=6),
        QualityThresholds(max_line_percent=90),
    ):
        assert [
            row["text"]
            for row in collect_sorted_by_id(
                apply_quality_rules(docs, limits=thresholds)
            )
        ] == texts


def test_long_text_is_measured_without_truncation(spark):
    text = "\n".join(f"w{i} " * 3 for i in range(100_000)) + "\nsame line" * 50_000
    (row,) = collect_rows(apply_quality_rules(make_documents(spark, [text])))
    assert (row["n_words"], row["n_dup_lines"], row["n_repeat_words"], row["kept"]) == (
        400_000,
        49_999,
        100_000,
        False,
    )


def test_handles_conflicting_columns_null_text_and_empty_input(spark):
    actual = collect_sorted_by_id(
        apply_quality_rules(
            with_conflicting_columns(
                make_documents(spark, [generate_random_text(1, 20), None])
            )
        )
    )
    assert [(row["text"], row["kept"]) for row in actual] == [
        (generate_random_text(1, 20), True),
        (None, False),
    ]
    assert_input_columns_preserved(actual, {"kept", "n_words"})
    assert collect_rows(apply_quality_rules(make_documents(spark, []))) == []


def test_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(queries.quality_rules(spark, get_sample_folder("sf0.001"))),
    )


def test_filtering_on_kept_column_does_not_recompute_metrics(spark):
    filtered_df = apply_quality_rules(
        queries.read_corpus_table(spark, get_sample_folder("sf0.001"), "documents")
    ).where("kept")
    assert get_query_plan(filtered_df).count(SYMBOLS) == 1
