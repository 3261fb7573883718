"""Tests for helpers shared by all corpus operators: word hashing, batch splitting and task serialization."""

import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from fleetledger.llm import batches
from fleetledger.llm.anchors import SparseSuffixes
from fleetledger.llm.byte_bpe import ByteBpe
from fleetledger.llm.quality_classifier import LineCrf
from fleetledger.llm.toxicity import Lexicon
from fleetledger.llm.words import Words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \t\n\v\f\r\xa0", max_size=20), max_size=6))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    word_bytes = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    actual = [
        word_bytes[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [(text or "").encode().split() for text in texts]
    assert (
        len(set(word_bytes))
        == len(set(words.hashes()))
        == len(set(zip(word_bytes, words.hashes())))
    )


def test_split_batches_limits_size_without_splitting_a_text(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_SIZE", 6)
    actual = batches.split_batches(
        [pa.record_batch({"text": ["ab", "cd", None, "a long text", "e"]})], "text"
    )
    assert [batch["text"].to_pylist() for batch in actual] == [
        ["ab", "cd"],
        [None],
        ["a long text"],
        ["e"],
    ]


def test_iter_groups_merges_groups_across_batches():
    actual = batches.iter_groups(
        [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3])], ["key"]
    )
    assert [group["key"].to_pylist() for group in actual] == [[1], [2, 2, 2], [3, 3]]


def test_tasks_deserialize_without_library_installed():
    script = "import pickle, sys; sys.modules['fleetledger'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([SparseSuffixes, ByteBpe, LineCrf, Lexicon()])
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
