"""Pipeline from raw documents to shuffled training tokens: clean, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.columns import has_word, apply_text_operator
from fleetledger.llm.jaccard_join import drop_near_duplicates
from fleetledger.llm.mixing import mix_sources
from fleetledger.llm.quality_rules import apply_quality_rules
from fleetledger.llm.queries import default_tokenizer, read_corpus_table
from fleetledger.llm.suffix_tree import remove_repeated_passages
from fleetledger.sources.scratch import new_scratch_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that fail the quality rules, including null and empty ones."""
    return apply_text_operator(docs, lambda df: apply_quality_rules(df).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words and drop documents left with no words."""
    return apply_text_operator(
        docs, lambda df: remove_repeated_passages(df).filter(has_word(F.col("text")))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with the sources rebalanced. Upsampled documents keep their original id."""
    return apply_text_operator(docs, mix_sources)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`.

    `round_trip` is true if the tokens decode to the original text, treating null as empty.
    """
    decoded_df = default_tokenizer().round_trip(docs)
    matches_original = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    result_df = decoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "round_trip": matches_original}
    )
    return result_df.drop("text", "token_ends", "decoded")


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
