"""Tests for suffix tree and suffix array deduplication against brute-force sliding-window searches."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetledger.llm import queries
from fleetledger.llm.reference_sql import SUBSTRING_DEDUP_SQL
from fleetledger.llm.suffix_array import multikey_quicksort, remove_later_copies
from fleetledger.llm.suffix_tree import remove_repeated_passages
from tests.llm.corpus import (
    assert_input_columns_preserved,
    assert_query_matches_sql,
    collect_sorted_by_id,
    make_documents,
    generate_random_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan, read_rows, get_sample_folder


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_word_spans(texts, size):
    texts = [split_words(text) for text in texts]
    ngram_counts = Counter(
        tuple(words[i : i + size])
        for words in texts
        for i in range(len(words) - size + 1)
    )
    for words in texts:
        starts = (
            i
            for i in range(len(words) - size + 1)
            if ngram_counts[tuple(words[i : i + size])] > 1
        )
        removed_positions = {
            position for start in starts for position in range(start, start + size)
        }
        yield len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def remove_repeated_byte_spans(texts, size):
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed_mask[start : start + size] = b"x" * size
            seen.add(data[start : start + size])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removed_mask)
        ]
        yield len(data), removed_mask.count(b"x"), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def generate_overlapping_texts(seed):
    """Generate texts from slices of a few shared passages, with periodic sequences and irregular whitespace."""
    rng = random.Random(seed)
    passages = [generate_random_text(seed * 10 + i, 90).split() for i in range(3)]
    passages += [
        ["a"] * 90,
        ["a", "b", "é"] * 30,
        ["\0"] * 60,
        rng.choices("ab", k=200),
    ]
    texts = [None, "", " \n"]
    for text_index in range(120):
        words = []
        for _ in range(rng.randint(1, 3)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            words += (
                passage[start : start + rng.randint(1, 70)]
                + generate_random_text(rng.getrandbits(30), text_index % 40).split()
            )
        separator = rng.choice([" ", " ", "\n", " \t"])
        texts.append(rng.choice(["", " "]) + separator.join(words))
    return texts + [texts[50]] * 40


@pytest.mark.parametrize(
    ("size", "group_size"), [(35, 20_000), (35, 7), (6, 50), (1, 300)]
)
def test_suffix_tree_dedup_matches_brute_force(spark, size, group_size):
    texts = generate_overlapping_texts(size + group_size)
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts), size, group_size)
    )
    assert [
        (row["n_words"], row["n_removed"], split_words(row["text"])) for row in actual
    ] == list(remove_repeated_word_spans(texts, size))


@pytest.mark.parametrize(
    ("size", "bucket_size"), [(100, 40_000), (100, 9), (13, 200), (1, 5_000)]
)
def test_suffix_array_dedup_matches_brute_force(spark, size, bucket_size):
    texts = generate_overlapping_texts(size + bucket_size)
    actual = collect_sorted_by_id(
        remove_later_copies(make_documents(spark, texts), size, bucket_size)
    )
    columns = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")
    assert [tuple(row[name] for name in columns) for row in actual] == list(
        remove_repeated_byte_spans(texts, size)
    )


def test_queries_match_brute_force_on_the_sample(spark):
    folder = get_sample_folder("sf0.001")
    texts = [
        row["text"]
        for row in sorted(read_rows(folder, "documents"), key=lambda row: row["doc_id"])
    ]

    def digest(data):
        return hashlib.sha256(data).hexdigest()

    actual = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.substring_dedup(spark, folder))
    ]
    assert actual == [
        (n_words, n_removed, digest(" ".join(remaining).encode()))
        for n_words, n_removed, remaining in remove_repeated_word_spans(texts, 35)
    ]
    actual = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.suffix_array_dedup(spark, folder))
    ]
    assert actual == [
        (n_bytes, n_removed, len(spans), digest(remaining))
        for n_bytes, n_removed, spans, remaining in remove_repeated_byte_spans(
            texts, 100
        )
    ]


def test_substring_query_matches_reference_sql(spark, tmp_path):
    docs = make_documents(spark, generate_overlapping_texts(3))
    assert_query_matches_sql(
        queries.substring_dedup, docs, tmp_path, SUBSTRING_DEDUP_SQL
    )


def test_preserves_whitespace_and_passages_below_min_length(spark):
    short_passage = generate_random_text(1, 34)
    long_passage = generate_random_text(2, 35)
    texts = [
        f" one\t{short_passage}\n",
        f"two {short_passage} three",
        f"head\n{long_passage}\n\ntail ",
        long_passage.replace(" ", "\n"),
    ]
    actual = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts))
    )
    assert [row["text"] for row in actual] == [texts[0], texts[1], "head\ntail ", ""]
    assert actual[2]["removed_spans"] == [{"start": 1, "end": 36}]


def test_long_texts_are_searched_without_truncation(spark):
    passage = generate_random_text(1, 60)
    texts = [
        f"{generate_random_text(2, 250_000)} {passage}",
        "x " * 700_000,
        f"{passage} end",
    ]
    docs = make_documents(spark, texts)
    assert [
        row["n_removed"] for row in collect_sorted_by_id(remove_repeated_passages(docs))
    ] == [60, 700_000, 60]
    assert [
        row["n_removed"] for row in collect_sorted_by_id(remove_later_copies(docs))
    ] == [0, 1_399_998, len(passage.encode())]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_random_text(1, 50)
    other_text = generate_random_text(2, 50)
    docs = with_conflicting_columns(
        make_documents(spark, [text, text, other_text, text, None], [5, 5, 5, None, 7])
    )

    actual = collect_rows(remove_repeated_passages(docs))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [(5, ""), (5, ""), (5, other_text), (None, ""), (7, None)]
    )
    assert_input_columns_preserved(actual, {"n_words", "n_removed"})

    actual = collect_rows(remove_later_copies(docs))
    assert Counter(
        (row["doc_id"], row["kept_bytes"].decode()) for row in actual
    ) == Counter([(5, text), (5, text), (5, other_text), (None, ""), (7, "")])
    assert_input_columns_preserved(actual, {"n_removed"})


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_later_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(make_documents(spark, []))) == []


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.suffix_array_dedup])
def test_plan_has_no_single_partition_or_cartesian_join(spark, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_query_plan(query(spark, get_sample_folder("sf0.001"))),
    )


@pytest.mark.parametrize("width", [0, 1, 8, 21])
def test_multikey_quicksort_sorts_rows_lexicographically(width):
    rows = np.random.default_rng(width).choice(
        np.array([0, 1, 255], np.uint8), (500, width), p=[0.9, 0.05, 0.05]
    )
    assert [bytes(row) for row in rows[multikey_quicksort(rows)]] == sorted(
        map(bytes, rows)
    )
