"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace (space, tab, LF, VT, FF, CR) to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def row_key(*extra_cols: Column) -> Column:
    """Return a hash that distinguishes documents despite null or duplicate ids and avoids skew on duplicate texts."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text", *extra_cols)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def apply_text_operator(
    docs_df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator to the documents and project its output onto the original columns.

    Columns other than `doc_id`, `text` and `source` are temporarily aliased so the operator cannot overwrite them.
    `n_chars` is recomputed if present.
    """
    aliases = [
        name if name in ("doc_id", "text", "source") else f"own_{i}"
        for i, name in enumerate(docs_df.columns)
    ]
    text_length = F.length("text").cast("long")
    output_cols = (
        text_length if name == "n_chars" else alias
        for name, alias in zip(docs_df.columns, aliases)
    )
    return operator(docs_df.toDF(*aliases)).select(*output_cols).toDF(*docs_df.columns)
