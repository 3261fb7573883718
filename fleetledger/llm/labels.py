"""Holdout split and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.columns import text_or_empty

FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set for evaluation. Documents with a null id never are."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0,
        F.lit(False),
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return a deterministic sample of at most `max_documents` labelled documents.

    The result has `text`, `label` (0 or 1) and `lot` (a pseudorandom sort key). Labels that are null, are
    neither 0 nor 1, or conflict for the same id are ignored. Documents are deduplicated by id.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    consistent_labels = label_ranges.filter(
        "label = most AND doc_id IS NOT NULL"
    ).withColumn("lot", F.xxhash64("doc_id"))
    sampled_labels = consistent_labels.orderBy("lot", "doc_id").limit(max_documents)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("lot", "label").agg(F.max("text").alias("text"))
