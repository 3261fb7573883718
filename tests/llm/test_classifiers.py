"""Tests for the CRF quality classifier and the toxicity lexicon. All insults and obfuscated spellings are synthetic."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import queries
from fleetledger.llm.folding import TextNormalizer
from fleetledger.llm.labels import held_out, sample_labelled_docs
from fleetledger.llm.line_features import FEATURES, extract_line_features
from fleetledger.llm.quality_classifier import LineCrf, forward_backward
from fleetledger.llm.toxicity import Lexicon
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    generate_random_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import read_rows, get_sample_folder


@pytest.fixture(scope="module")
def field(spark):
    docs, labels = (
        queries.read_corpus_table(spark, get_sample_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    return LineCrf.fit(docs, labels)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def collect_held_out_predictions(spark, query) -> list[dict]:
    folder = get_sample_folder("sf0.1")
    labels_by_id = {row["doc_id"]: row for row in read_rows(folder, "labels")}
    predictions = collect_rows(query(spark, folder))
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    return [
        row | labels_by_id[row["doc_id"]]
        for row in predictions
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]


def test_low_quality_precision_and_recall_on_held_out_set(spark):
    rows = collect_held_out_predictions(spark, queries.quality_scores)
    assert np.mean([not row["predicted"] for row in rows if not row["quality"]]) >= 0.95
    assert np.mean([not row["quality"] for row in rows if not row["predicted"]]) >= 0.95


def test_toxicity_precision_and_recall_on_held_out_set(spark):
    rows = collect_held_out_predictions(spark, queries.toxicity_scores)
    assert np.mean([row["toxic"] for row in rows if row["predicted"]]) >= 0.95
    assert (
        np.mean([row["predicted"] for row in rows if row["toxic"] and row["quality"]])
        >= 0.98
    )
    # Some low-quality sample documents are labelled toxic even though their text no longer contains an abusive word.
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) >= 0.9


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    folder = get_sample_folder("sf0.001")
    docs, labels = (
        queries.read_corpus_table(spark, folder, name)
        for name in ("documents", "labels")
    )
    flipped_labels = {
        name: F.when(held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        [row["score"] for row in collect_sorted_by_id(query(spark, path))]
        for path in (folder, str(tmp_path))
    )
    assert after == pytest.approx(before)


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = make_documents(
        spark, ["a", "b", None, "d", "e", "f", "g"], [1, 1, 2, 3, 4, 5, None]
    )
    quality_labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (5, 0),
        (5, 1),
        (None, 1),
    ]
    labels = create_labels_df(
        spark, [(doc_id, quality, 0) for doc_id, quality in quality_labels]
    )
    actual = collect_rows(sample_labelled_docs(docs, labels, "quality", 10))
    assert sorted((row["text"], row["label"]) for row in actual) == [("", 0), ("b", 1)]
    assert sample_labelled_docs(docs, labels, "toxic", 3).count() == 3


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(scale=2, size=10)
    transitions = rng.normal(size=(2, 2))
    is_sequence_start = np.isin(np.arange(10), [0, 1, 8])
    paths = np.array(list(itertools.product((0, 1), repeat=10)))
    transition_ids = (2 * np.roll(paths, 1, axis=1) + paths)[:, ~is_sequence_start]
    path_probs = np.exp(
        paths @ emissions + transitions.ravel()[transition_ids].sum(axis=1)
    )
    path_probs /= path_probs.sum()

    marginals, transition_counts = forward_backward(
        emissions, transitions, is_sequence_start
    )
    assert marginals == pytest.approx(path_probs @ paths)
    assert transition_counts.ravel() == pytest.approx(
        [path_probs @ (transition_ids == i).sum(axis=1) for i in range(4)]
    )


def test_line_features_match_hand_computed_values():
    lines = extract_line_features(pa.array(["Go go go 12.\n \n#x\r\n#x", None, "#x"]))
    assert (lines.text.tolist(), lines.length.tolist()) == ([0, 0, 0, 2], [12, 2, 2, 2])
    columns = dict(zip(FEATURES, lines.features.T.tolist()))
    assert columns["digits"] == pytest.approx([2 / 12, 0, 0, 0])
    assert columns["symbols"] == [0, 0.5, 0.5, 0.5]
    assert columns["stuttered_words"] == [0.25, 0, 0, 0]
    assert (columns["ends_sentence"], columns["repeated_line"]) == (
        [1, 0, 0, 0],
        [0, 1, 1, 0],
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, field):
    good_lines = [
        ". ".join(generate_random_text(10 * i + j, 12).capitalize() for j in range(4))
        + "."
        for i in range(6)
    ]
    lines = good_lines + ["BUY!! NOW!! " * 15] * 4
    (row,) = collect_rows(field.score(make_documents(spark, ["\n".join(lines)])))
    assert min(row["line_scores"][:5]) > 0.8 and max(row["line_scores"][6:]) < 0.2
    lengths = [len(line.strip().encode()) for line in lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )
    assert np.trace(field.transitions) > np.trace(field.transitions[::-1])


def test_scoring_handles_null_empty_long_and_duplicate_documents(spark, field):
    long_text = f"{generate_random_text(1, 30)}.\n" * 10 + "IDIOT!! $$$\n" * 150_000
    docs = with_conflicting_columns(
        make_documents(spark, [None, "", " \n", long_text, long_text], [1, 2, 3, 4, 4])
    )
    for model, expected in ((field, 0), (Lexicon(), 1)):
        actual = collect_sorted_by_id(model.score(docs))
        assert [row["score"] for row in actual] == pytest.approx(
            [0, 0, 0, expected, expected], abs=0.01
        )
        assert_input_columns_preserved(actual, {"score"})
        assert collect_rows(model.score(make_documents(spark, []))) == []


def test_training_without_labels_keeps_model_defaults(spark):
    docs = make_documents(spark, ["Some words."])
    labels = create_labels_df(spark, [])
    assert collect_rows(LineCrf.fit(docs, labels).score(docs))[0][
        "score"
    ] == pytest.approx(0.5)
    assert Lexicon().learn(make_documents(spark, []), labels) == Lexicon()


def test_normalizer_deobfuscates_text_and_preserves_numbers_and_accents():
    expected_by_input = {
        "1D10T!!": " idiot ",
        "$tup!d, tr@sh": " stupid trash ",
        "іdіоt ｍｏ𝐫on": " idiot moron ",
        "mo\u200bron\n\n1337 Café": " moron 1337 café ",
        "": " ",
        None: " ",
    }
    assert TextNormalizer()(pa.array(list(expected_by_input))) == list(
        expected_by_input.values()
    )


def test_lexicon_normalizes_by_document_length_and_skips_allowlisted_phrases(spark):
    lexicon = Lexicon(
        {"trash": 0.5, "idiot": 0.2, "idio*": 1.0, "go away": 2.0},
        ["trash can*", "idiom"],
    )
    texts = [
        "Tr4sh, trash cans, trashy",
        "1diot idiom",
        "go\n  AWAY",
        "idiot " + "word " * 899,
    ]
    actual = collect_sorted_by_id(lexicon.score(make_documents(spark, texts)))
    assert [row["density"] for row in actual] == pytest.approx(
        [0.5 / 104, 1 / 102, 2 / 102, 1 / 1000]
    )
    assert [row["matched_terms"] for row in actual] == [
        ["trash"],
        ["idio*"],
        ["go away"],
        ["idio*"],
    ]
    assert [row["score"] >= 0.5 for row in actual] == [False, True, True, False]


def test_learned_stem_matches_unseen_suffixes(spark):
    texts = [
        f"{generate_random_text(i, 60)} "
        + (f"grobnak{'abcdefgh'[i // 5]} " * 2 if i % 5 == 0 else "")
        for i in range(40)
    ]
    labels = create_labels_df(spark, [(i, 1, int(i % 5 == 0)) for i in range(40)])
    lexicon = Lexicon({}).learn(make_documents(spark, texts), labels)
    actual = collect_sorted_by_id(
        lexicon.score(
            make_documents(
                spark,
                [
                    f"{generate_random_text(77, 50)} gr0bnakzz grobnaky",
                    generate_random_text(78, 50),
                ],
            )
        )
    )
    assert [row["score"] >= 0.5 for row in actual] == [True, False]
