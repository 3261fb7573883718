"""Key uniqueness checks for tables without database-enforced constraints."""

from functools import reduce

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import literal


class DuplicateKeyError(ValueError):
    """Raised when a unique key column contains duplicate values."""


def require_unique_key(key: str, /, **tables: DataFrame) -> None:
    """Raise `DuplicateKeyError` if `key` has duplicates within any table. Reads only that column, in one job."""
    key_dfs = (
        df.selectExpr(f"{literal(name)} AS source", key) for name, df in tables.items()
    )
    duplicates = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("source", key)
        .count()
        .filter("count > 1")
    )
    for source, value, count in duplicates.orderBy("source", key).take(1):
        raise DuplicateKeyError(f"{key} {value} occurs {count} times in {source}")
