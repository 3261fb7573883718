"""Test pre-tokenization against the reference regex and BPE encoding against tiktoken."""

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetledger.llm import queries
from fleetledger.llm.batches import flat_bytes
from fleetledger.llm.byte_bpe import ByteBpe, decode_range
from fleetledger.llm.pretokenize import Pretokenizer
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    generate_random_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.support import read_rows, get_sample_folder

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def assert_pieces():
    pretokenizer = Pretokenizer()

    def assert_matches_regex(texts):
        data, offsets = flat_bytes(pa.array(texts, pa.string()))
        boundaries = [*pretokenizer.piece_starts(data, offsets), len(data)]
        actual = [
            data[start:stop].tobytes().decode()
            for start, stop in itertools.pairwise(boundaries)
        ]
        assert actual == [
            piece
            for text in texts
            for piece in regex.findall(PRETOKENIZER_PATTERN, text)
        ]

    return assert_matches_regex


def test_pretokenizer_matches_regex_on_all_short_strings(assert_pieces):
    assert_pieces(
        [
            "".join(chars)
            for length in range(6)
            for chars in itertools.product("' \nsle1.r", repeat=length)
        ]
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("'''   \t\n\x1c\x85\xa0\u3000stdmrevlSé中٣½1.!😀\u0301\0", max_size=60),
        max_size=5,
    )
)
def test_pretokenizer_matches_regex_on_mixed_scripts(assert_pieces, texts):
    assert_pieces(texts)


def test_composing_transition_functions_is_associative():
    pretokenizer = Pretokenizer()
    compose = pretokenizer._compose
    table = pretokenizer._composed
    a, b, c = np.random.default_rng(1).integers(
        len(table), size=(3, 100_000), dtype=table.dtype
    )
    assert np.array_equal(compose(compose(a, b), c), compose(a, compose(b, c)))


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, expected_ids):
    unicode_text = "".join(
        f" {chr(codepoint)}'s"
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    )
    texts = [
        None,
        "",
        "It's 2 o'clock  \n\n<|endoftext|>",
        "a" * 20_000,
        " " * 999,
        generate_random_text(1, 300_000),
        unicode_text,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts + texts[2:3], [*range(7), None])
    )
    actual = collect_sorted_by_id(tokenizer.decode(tokenizer.encode(docs)))
    for row in actual:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert [row["text"] for row in actual] == texts + texts[2:3]
    assert_input_columns_preserved(actual, {"token_ids"})


def test_round_trip_query_digests_match_on_sample_data(spark, expected_ids):
    sample_dir = get_sample_folder("sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    for row in collect_rows(queries.token_round_trip(spark, sample_dir)):
        ids = expected_ids(text := texts.pop(row["doc_id"]))
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids),
            *digests,
        )
    assert not texts


def test_decode_range_uses_token_offsets(spark, tokenizer):
    encoded = tokenizer.encode(
        make_documents(spark, ["é one two three", "one"]).coalesce(1)
    )
    actual = collect_sorted_by_id(
        encoded.withColumn("middle", decode_range(F.lit(1), F.lit(3)))
    )
    assert [(row["token_ends"], row["middle"]) for row in actual] == [
        ([2, 6, 10, 16], b" one two"),
        ([3], b""),
    ]


def test_handles_invalid_utf8_unknown_ids_and_empty_input(spark, tokenizer):
    # Deliberately malformed input: an invalid UTF-8 byte and out-of-vocabulary token IDs.
    invalid_utf8 = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        collect_rows(tokenizer.decode(tokenizer.encode(invalid_utf8)))[0]["decoded"]
        == "a\ufffd".encode()
    )
    invalid_ids = spark.createDataFrame(
        [(None,), ([-1, None, 64, 10**6],)], "token_ids array<int>"
    )
    assert [row["decoded"] for row in collect_rows(tokenizer.decode(invalid_ids))] == [
        b"",
        b"a",
    ]
    assert (
        collect_rows(tokenizer.decode(tokenizer.encode(make_documents(spark, []))))
        == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})
