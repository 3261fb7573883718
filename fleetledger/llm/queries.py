"""Predefined corpus queries. Each runs one operator with default settings on the tables in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.byte_bpe import ByteBpe
from fleetledger.llm.chat_format import format_conversations
from fleetledger.llm.columns import normalize_whitespace, text_or_empty
from fleetledger.llm.embedding_dedup import dedup_embeddings
from fleetledger.llm.jaccard_join import jaccard_join
from fleetledger.llm.labels import held_out
from fleetledger.llm.mixing import mix_sources
from fleetledger.llm.quality_classifier import LineCrf
from fleetledger.llm.quality_rules import QUALITY_METRICS, apply_quality_rules
from fleetledger.llm.suffix_array import remove_later_copies
from fleetledger.llm.suffix_tree import remove_repeated_passages
from fleetledger.llm.toxicity import Lexicon

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the 50,000-token BPE tokenizer from `folder`, defaulting to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").filter(~held_out())


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a CRF trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, folder)
    return _to_predictions(
        LineCrf.fit(docs, _read_training_labels(spark, folder)).score(docs),
        QUALITY_THRESHOLD,
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate count and class, using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(_read_texts(spark, folder))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity threshold of 0.95, its cluster, and whether it is kept."""
    return dedup_embeddings(read_corpus_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the 20% holdout set."""
    docs = _read_texts(spark, folder)
    return _to_predictions(
        Lexicon().learn(docs, _read_training_labels(spark, folder)).score(docs),
        TOXICITY_THRESHOLD,
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word passages; return each document's word counts and a digest of the remaining words."""
    digest = F.sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans written by the assistant."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = default_tokenizer()
    return tokenizer.decode(
        tokenizer.encode(_read_texts(spark, folder)).select("doc_id", "token_ids")
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier; return each document's counts and a digest of the remaining bytes."""
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return remove_later_copies(_read_texts(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, quality flags and counts of removed per-source boilerplate."""
    flagged_df = apply_quality_rules(read_corpus_table(spark, folder, "documents"))
    return flagged_df.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )
