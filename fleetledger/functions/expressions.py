"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def literal(value: str | date | datetime) -> str:
    """Format a string, date or timestamp as a SQL literal, dropping any time zone."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape $ because Spark substitutes ${name} variables even inside quotes.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def null_safe_isin(column: str, values: Iterable[str | None]) -> str:
    """Check whether the column is in `values`, where None matches null. Never evaluates to null."""
    values = list(values)
    literals = ", ".join(literal(value) for value in values if value is not None)
    if not literals:
        return f"({column} IS NULL)" if values else "false"
    return f"coalesce({column} IN ({literals}), {None in values})"


def all_not_null(*columns: str) -> str:
    """Check whether all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def nulls_last_key(columns: Sequence[str]) -> str:
    """Build a struct sort key equivalent to `ORDER BY columns NULLS LAST`; plain structs sort nulls first."""
    fields = (
        f"'null_{i}', {column} IS NULL, 'value_{i}', {column}"
        for i, column in enumerate(columns)
    )
    return f"named_struct({', '.join(fields)})"


def batch_number_expr(row_number: str, size: int) -> str:
    """Compute the 1-based batch number for a 1-based row number."""
    if size < 1:
        raise ValueError(f"size must be positive, got {size}")
    return f"(({row_number} + {size - 1}) div {size})"
