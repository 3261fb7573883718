"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_multiset

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names the operators use for output or intermediate columns, plus two that require quoting.
CONFLICTING_COLUMNS = """key row_key spans spans_key Spans_ measures removed kept n_words n_removed score node class_id n_links
              rate copy copies shuffle_key token_ids label c0 c1 _salt count a.b `odd`""".split()


def make_documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Create a documents DataFrame with three partitions, defaulting to IDs from 0 and a single source."""
    texts = list(texts)
    columns = {
        "doc_id": list(range(len(texts))) if ids is None else ids,
        "text": texts,
        "lang": [None] * len(texts),
        "source": ["web"] * len(texts) if sources is None else sources,
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(
        pa.table(columns, schema=DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(rows: list[dict], overwritten: set[str]) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - overwritten
    )
    assert all(row[name] != "mine" for row in rows for name in overwritten)


def generate_random_text(seed: int, n_words: int) -> str:
    """Generate a string of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra té ßo vi du pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows sorted by ID, with nulls last."""
    return sorted(collect_rows(df), key=lambda row: (row[id_col] is None, row[id_col]))


def assert_query_matches_sql(query, docs: DataFrame, data_dir, sql: str) -> None:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    actual = query(docs.sparkSession, str(data_dir)).toArrow()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet/*.parquet')"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.schema.types == expected.schema.types
        and actual.column_names == expected.column_names
    )
    assert_same_rows(to_multiset(actual), to_multiset(expected))
