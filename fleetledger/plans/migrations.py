"""Schema migrations for stores that predate the current run id format.

Both migrations detect migrated tables from their schema, so they are safe to rerun. An error
stops the migration at the failing table and leaves that table unchanged.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, literal, aggregate_by
from fleetledger.sources.store import Store

STAGING_TABLES = ("invoice_headers", "invoice_lines")
TABLES_WITH_RUN_ID = (*STAGING_TABLES, "extract_state", "invoice_backlog")


def add_run_id(store: Store, table_names: Sequence[str] = STAGING_TABLES) -> list[str]:
    """Add a numeric `run_id` as the last column, null for existing rows. Returns the migrated table names.

    No rows are rewritten: an empty append adds the column to the schema, and it reads as null from older files.
    """
    migrated = []
    for name in table_names:
        table = store.table_as_stored(name)
        df = table.read()
        if "run_id" not in df.columns:
            table.append(derive(df.filter("false"), run_id="CAST(NULL AS bigint)"))
            migrated.append(name)
    return migrated


def retype_run_id(
    store: Store, table_names: Sequence[str] = TABLES_WITH_RUN_ID
) -> list[str]:
    """Cast a numeric `run_id` to a string of digits and make it the last column. Returns the migrated table names."""
    migrated = []
    for name in table_names:
        table = store.table_as_stored(name)
        df = table.read()
        if dict(df.dtypes)["run_id"] != "string":
            other_columns = [column for column in df.columns if column != "run_id"]
            table.replace(
                df.selectExpr(
                    *other_columns, "string(CAST(run_id AS decimal(38,0))) AS run_id"
                )
            )
            migrated.append(name)
    return migrated


def count_rows_per_run(
    store: Store, table_names: Sequence[str] = TABLES_WITH_RUN_ID
) -> DataFrame:
    """Return each table's row count per run and last column name, to compare before and after a migration."""

    def count_table_rows(name: str) -> DataFrame:
        df = store.read(name)
        counts = aggregate_by(
            derive(df, table_name=literal(name)),
            ["table_name", "run_id"],
            row_count="count(*)",
        )
        return derive(counts, last_column=literal(df.columns[-1]))

    return reduce(DataFrame.union, map(count_table_rows, table_names))
