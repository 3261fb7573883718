"""Rule-based quality filtering: repetition within a document and boilerplate lines across a host's documents.

Only DataFrame functions are used, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.columns import (
    has_word,
    row_key,
    normalize_whitespace,
    unique_column_name,
    text_or_empty,
)
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality checks and boilerplate detection.

    A document fails if it has fewer than `min_words` words or more than `max_repeat_percent` of them
    are repeated. A line is boilerplate if it appears in more than `max_line_documents` and more than
    `max_line_percent` of a host's documents. A document is `depleted` if boilerplate removal leaves
    fewer than `min_words` words or less than `min_percent_left` of its words.
    """

    min_words: int = 10
    max_repeat_percent: float = 20
    max_line_documents: int = 5
    max_line_percent: float = 1
    min_percent_left: float = 20


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines and flag low-quality documents.

    Returns every row with cleaned `text`, the QUALITY_METRICS of the original text (see
    `compute_text_metrics`), `n_removed_lines`, `n_removed_words`, the flags `base_failed` and `depleted`,
    and `kept`, which is true if neither flag is set. Existing columns with those names are replaced.

    Lines are split on LF and compared after lowercasing, normalizing whitespace and replacing numbers
    with 0; blank lines are never removed. Exact copies and duplicate rows count as one document, so they
    are left for deduplication, which keeps one. Null hosts are grouped as one host. Null text stays null
    and, like empty text, fails. Texts are never truncated, and empty input produces empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    key_col, metrics_col, removed_col = (
        unique_column_name(docs, name) for name in ("row_key", "measures", "removed")
    )
    # Use a generator so that Spark cannot inline the metrics expression into filters on the quality flags.
    metrics_df = docs.withColumns(
        {
            key_col: row_key(host),
            metrics_col: F.explode(F.array(compute_text_metrics(text_or_empty()))),
        }
    )
    joined_df = metrics_df.join(
        _find_boilerplate(docs, host, limits).toDF(key_col, removed_col),
        key_col,
        "left",
    )

    n_words = F.col(metrics_col).n_words
    line_numbers = F.col(removed_col).numbers
    n_removed_words = F.coalesce(F.col(removed_col).n_words, F.lit(0))
    n_remaining = n_words - n_removed_words
    too_repetitive = (
        100 * F.col(metrics_col).n_repeat_words > limits.max_repeat_percent * n_words
    )
    failed = (n_words < limits.min_words) | too_repetitive
    depleted = line_numbers.isNotNull() & (
        (n_remaining < limits.min_words)
        | (100 * n_remaining < limits.min_percent_left * n_words)
    )
    output_columns = {
        "text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
            _remove_lines(F.col("text"), line_numbers)
        ),
        **{name: F.col(metrics_col)[name] for name in QUALITY_METRICS},
        "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed_words,
        "base_failed": failed,
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return joined_df.withColumns(output_columns).drop(key_col, metrics_col, removed_col)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of QUALITY_METRICS for a non-null text.

    The metrics count words, characters in words, SYMBOLS, non-blank lines that duplicate an earlier
    line, and words covered by an n-gram of REPEAT_WORDS words that occurs more than once in the text.
    """

    def build_metrics(normalized: Column) -> Column:
        n_words = _count_words(normalized)
        lines = F.filter(F.split(text, "\n"), has_word)
        counts = (
            n_words,
            F.length(normalized) - F.greatest(n_words - 1, F.lit(0)),
            F.regexp_count(text, F.lit(SYMBOLS)),
            _let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _let(F.split(normalized, " "), _count_repeated_words),
        )
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(QUALITY_METRICS, counts)
            )
        )

    return _let(normalize_whitespace(text), build_metrics)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_words(normalized: Column) -> Column:
    n_spaces = F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit(" "))
    )
    return F.when(normalized == "", 0).otherwise(n_spaces + 1)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. A cheap sort by hash finds the few candidates, which are then
    sorted by text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WORDS)

    def to_hash_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(get_ngram(start)), 32) + start

    def to_text_key(hash_key: Column) -> Column:
        start = hash_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(REPEAT_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WORDS - 1))
    candidates = _filter_duplicate_keys(
        F.transform(starts, to_hash_key), lambda hash_key: F.shiftright(hash_key, 32)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, to_text_key), lambda ngram: ngram.words
    )
    return F.when(
        F.size(words) > REPEAT_WORDS,
        _let(F.sort_array(repeated.start), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), keep_duplicates)


def _find_boilerplate(
    docs: DataFrame, host: Column, limits: QualityThresholds
) -> DataFrame:
    """Return the row key of each document with boilerplate, plus those lines' `numbers` and total `n_words`."""

    def summarize_line(normalized: Column) -> Column:
        return F.struct(
            F.xxhash64(normalized).alias("line"),
            _count_words(normalized).alias("n_words"),
        )

    lines = F.split(F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0"), "\n")
    summaries_df = materialize(
        docs.select(
            row_key(host).alias("key"),
            F.xxhash64(host).alias("host"),
            F.xxhash64(text_or_empty()).alias("document"),
            F.transform(
                lines, lambda line: _let(normalize_whitespace(line), summarize_line)
            ).alias("lines"),
        )
    )
    exploded_df = summaries_df.select(
        "key", "host", "document", F.posexplode("lines").alias("number", "outline")
    )
    lines_df = exploded_df.select(
        "key", "host", "document", "number", "outline.*"
    ).filter("n_words > 0")

    line_counts_df = lines_df.groupBy("host", "line").agg(
        F.count_distinct("document").alias("n_documents")
    )
    host_sizes_df = summaries_df.groupBy("host").agg(
        F.count_distinct("document").alias("host_size")
    )
    candidates_df = materialize(
        line_counts_df.filter(F.col("n_documents") > limits.max_line_documents)
    )
    boilerplate_df = salted_join(candidates_df, host_sizes_df, ["host"])
    boilerplate_df = boilerplate_df.filter(
        100 * F.col("n_documents") > limits.max_line_percent * F.col("host_size")
    )

    matched_df = salted_join(
        lines_df.drop("document"),
        boilerplate_df.select("host", "line"),
        ["host", "line"],
        "left_semi",
    )
    per_document = (
        matched_df.select("key", "number", "n_words").distinct().groupBy("key")
    )
    return per_document.agg(
        F.struct(
            F.collect_list("number").alias("numbers"), F.sum("n_words").alias("n_words")
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return _let(F.split(text, "\n"), join_remaining)
