"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

from collections import Counter

import corpus_pipeline
from fleetledger.llm.queries import default_tokenizer
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents,
    generate_random_text,
    collect_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {i: generate_random_text(i, 80) for i in range(30)} | {
        None: generate_random_text(30, 80),
        31: generate_random_text(31, 200_000),
    }
    passage = generate_random_text(100, 60)
    original = generate_random_text(101, 200)
    words = generate_random_text(104, 120).split()
    dirty_texts = {
        40: None,
        41: "",
        42: "spam " * 50,
        43: original,
        44: original,
        45: f"{original} and more",
        46: f"{generate_random_text(102, 50)} {passage}",
        47: f"{passage} {generate_random_text(103, 50)}",
        48: " ".join(words),
        49: " ".join(words[:50]),
    }
    texts = {
        i: f"Accept all cookies\n{text}" for i, text in clean_texts.items()
    } | dirty_texts
    sources = [None, "news", "news"] * 14 + [None]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts.values(), texts[0]], [*texts, 0], sources)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    results, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(collect_rows(docs))
    cleaned, doc_deduped, passage_deduped, mixed = (
        Counter((row["doc_id"], row["text"]) for row in rows) for rows in results[:4]
    )

    assert cleaned == Counter(
        [
            *clean_texts.items(),
            (0, clean_texts[0]),
            *((i, dirty_texts[i]) for i in range(43, 50)),
        ]
    )
    assert doc_deduped == Counter(
        [*clean_texts.items(), *((i, dirty_texts[i]) for i in (43, 46, 47, 48, 49))]
    )
    remaining_texts = {
        43: original,
        46: f"{generate_random_text(102, 50)} ",
        47: generate_random_text(103, 50),
        48: " ".join(words[50:]),
    }
    assert passage_deduped == Counter((clean_texts | remaining_texts).items())
    assert set(mixed) < set(passage_deduped) and max(mixed.values()) > 1
    assert all(
        row["n_chars"] == len(row["text"]) for rows in results[:4] for row in rows
    )
    assert_input_columns_preserved(results[3], set())

    tokenized_rows = collect_rows(
        default_tokenizer().decode(corpus_pipeline.run(spark, str(tmp_path)))
    )
    assert (
        Counter((row["doc_id"], row["decoded"].decode()) for row in tokenized_rows)
        == mixed
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized_rows
    )


def test_each_stage_handles_empty_input_and_all_null_rows(spark, tmp_path):
    null_docs = make_documents(spark, [None, None], [None, None], [None, None])
    for docs, expected in (
        (make_documents(spark, []), [0, 0, 0, 0, 0]),
        (null_docs, [0, 1, 0, 0, 2]),
    ):
        assert [
            len(collect_rows(stage(spark, docs, str(tmp_path))))
            for _, stage in corpus_pipeline.STAGES
        ] == expected
