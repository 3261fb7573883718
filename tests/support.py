"""Helpers for building small tables and for comparing results with DuckDB."""

import io
import os
import re
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.schemas import MONEY, TABLES, TIME
from fleetledger.sources.store import Table
from fleetledger.vehicles.feed import LAYOUT, RECORD_LENGTH

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 3),
}

MOVEMENT_FILE = "FLEET_UNITS_FEED_01.TXT"
REFRESH_FILE = "FLEET_UNITS_FEED_02.TXT"
NOW = datetime(2024, 7, 1, 3)
EARLIER = datetime(2024, 4, 1)
TINY_PART_ROWS = "20"


def get_sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write an input table to Parquet, filling omitted columns with nulls."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def build_fixed_width_record(**fields: str | None) -> str:
    """Build a fixed-width feed record, padding omitted fields with spaces."""
    characters = [" "] * RECORD_LENGTH
    for name, value in fields.items():
        start, length = LAYOUT[name]
        characters[start - 1 : start - 1 + length] = (value or "").ljust(length)[
            :length
        ]
    return "".join(characters)


def build_feed_rows(*records: tuple[int, dict]) -> list[dict]:
    """Build feed rows from (run_id, fields) pairs, defaulting to a vehicle entering the French fleet."""
    defaults = {"country": "FR", "status_code": "I"}
    return [
        {
            "record_id": record_id,
            "run_id": run_id,
            "vehicle_record": build_fixed_width_record(**defaults | fields),
        }
        for record_id, (run_id, fields) in enumerate(records, 1)
    ]


def run(run_id: int, file_name: str = MOVEMENT_FILE, day: int = 0) -> dict:
    """Build the metadata row for a feed run."""
    source_metadata = {
        "file_name": file_name,
        "object_number": "IN-1",
        "invoked_by": "clerk",
    }
    return {"run_id": run_id, "received_at": EARLIER + timedelta(day)} | source_metadata


def header(invoice_id: int, **changes) -> dict:
    """Build the header row for a valid, unpaid invoice."""
    return {
        "invoice_id": invoice_id,
        "invoice_number": "INV-1",
        "invoice_date": "2024-05-02",
        "dealer_invoice_amt": Decimal(100),
        "payment": "N",
        "vin": "QTESTVEHICLE00001",
        "org_id": 1,
        "region": "EU",
        "run_id": "7",
    } | changes


def line(invoice_id: int | None, **changes) -> dict:
    """Build a valid invoice line that matches the `header` defaults."""
    return {
        "invoice_id": invoice_id,
        "run_id": "7",
        "line_number": 1,
        "line_type": "ITEM",
        "ccid": 1,
        "amount": Decimal(100),
        "tag": "BO",
        "org_id": 1,
        "segment1": "10",
        "conv_po_num": "PO1",
        "lookup_code": "11111",
    } | changes


def build_stored_invoice_row(invoice_id: int, status: str | None, **changes) -> dict:
    """Build an invoice state row as stored by a previous extract."""
    defaults = {"region": "EU", "error_flag": "N", "last_update_date": EARLIER}
    return {"invoice_id": invoice_id, "sent_status": status} | defaults | changes


class Stopped(Exception):
    """Raised to simulate a job crash."""


def _patch_commit_to_fail(table_name: str, commits: bool):
    original_commit = Table.commit

    def commit_with_failure(table: Table, write) -> None:
        is_target = Path(table.path).name == table_name
        if commits or not is_target:
            original_commit(table, write)
        if is_target:
            raise Stopped(table_name)

    return patch.object(Table, "commit", commit_with_failure)


def fail_before_commit(table_name: str):
    """Return a context manager that simulates a crash after the table's files are written but before the commit."""
    return _patch_commit_to_fail(table_name, commits=False)


def fail_after_commit(table_name: str):
    """Return a context manager that simulates a crash immediately after a commit to the table."""
    return _patch_commit_to_fail(table_name, commits=True)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def plans_run(spark: SparkSession):
    """Yield a list that is populated on exit with the tree and node descriptions of each plan run in the context."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    plans = []
    first_execution_id = (
        get_executions().last().executionId() + 1
        if status_store.executionsCount()
        else 0
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    for execution_id in range(
        first_execution_id, get_executions().last().executionId() + 1
    ):
        tree, *nodes = (
            status_store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .split("\n\n")
        )
        plans.append((tree, nodes))


@contextmanager
def shuffles_run(spark: SparkSession):
    """Yield a list that is populated on exit with the set of column names of each shuffle run in the context."""
    shuffles = []
    with plans_run(spark) as plans:
        yield shuffles
    for tree, nodes in plans:
        exchange_ids = tuple(
            re.findall(r"\bExchange (\(\d+\))", tree.split("== Initial Plan ==")[0])
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#\d+", node))
            for node in nodes
            if node.strip().startswith(exchange_ids)
        )


@contextmanager
def scans_of(spark: SparkSession, table_name: str):
    """Yield a list that is populated on exit with a description of each scan of the input table in the context."""
    scans = []
    with plans_run(spark) as plans:
        yield scans
    seen_cached_scans = set()
    for tree, nodes in plans:
        scan_ids = re.findall(
            r"Scan parquet +(\(\d+\))", tree.split("== Initial Plan ==")[0]
        )
        table_scans = [
            node
            for node in nodes
            if node.strip().startswith(tuple(scan_ids))
            and f"/{table_name}.parquet]" in node
        ]
        if "InMemoryRelation" in tree:
            # The scan behind a cached sample appears in every plan that uses it but runs only once, so deduplicate it.
            table_scans = {
                node.strip().split("\n", 1)[1] for node in table_scans
            } - seen_cached_scans
            seen_cached_scans |= table_scans
        scans.extend(table_scans)


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:2]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_sql(result: pa.Table, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert result.column_names == expected.column_names
    assert_same_rows(to_multiset(result), to_multiset(expected))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
