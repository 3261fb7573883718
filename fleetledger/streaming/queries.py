"""Backfill the streaming jobs from a directory of tables.

Each query replays full tables through the production job, which stops and resumes between deliveries,
and returns the job's output table. The input directory is not modified.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.amounts import total
from fleetledger.functions.expressions import aggregate_by
from fleetledger.period import CLOSING_TIME
from fleetledger.sources.schemas import INVOICE_LINES
from fleetledger.sources.store import Store
from fleetledger.streaming import backlog, invoices, payments, vehicles
from fleetledger.streaming.landing import Replay


def _replay_tables(
    spark: SparkSession, sf_dir: str, start: Callable[..., StreamingQuery], *tables: str
) -> Store:
    store = Store.scratch(spark, sf_dir)
    Replay(store, *tables).run(partial(start, store))
    return store


def stream_vehicle_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vehicle master after streaming the full feed."""
    store = _replay_tables(
        spark,
        sf_dir,
        partial(vehicles.start_vehicle_master, job_time=CLOSING_TIME),
        "vehicle_feed",
    )
    columns = "run_id vin country unit license mileage status_code delivery_date org_id"
    return store.read("vehicle_master").selectExpr(*columns.split())


def stream_value_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct add and remove requests from the streamed movement files."""
    store = _replay_tables(spark, sf_dir, vehicles.start_value_changes, "vehicle_feed")
    return store.table(vehicles.EMITTED_CHANGES).read(empty_as=vehicles.CHANGE_COLUMNS)


def stream_fleet_movements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fleet additions and removals per country over sliding seven-day windows."""
    store = _replay_tables(
        spark, sf_dir, vehicles.start_fleet_movements, "vehicle_feed"
    )
    return store.table(vehicles.FLEET_MOVEMENTS).read(
        empty_as=vehicles.MOVEMENT_COLUMNS
    )


def stream_invoice_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after streaming all headers."""
    store = _replay_tables(
        spark,
        sf_dir,
        partial(invoices.start_invoice_extract, job_time=CLOSING_TIME),
        "invoice_headers",
    )
    columns = "invoice_id run_id sent_status inv_status_code error_flag error_desc po_number area_number sum_of_amounts"
    return store.read("extract_state").select(*columns.split())


def stream_header_line_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each header's on-time line totals, flagging headers with no on-time lines."""
    store = _replay_tables(
        spark,
        sf_dir,
        invoices.start_header_line_match,
        "invoice_headers",
        "invoice_lines",
    )
    return (
        store.table(invoices.LINE_ARRIVALS)
        .read(empty_as=invoices.ARRIVAL_COLUMNS)
        .drop("run_id", "header_at")
    )


def stream_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return control totals per run for the deduplicated lines."""
    store = _replay_tables(spark, sf_dir, invoices.start_line_dedup, "invoice_lines")
    distinct_lines = store.table(invoices.DISTINCT_LINES).read(empty_as=INVOICE_LINES)
    return aggregate_by(
        distinct_lines,
        ["run_id"],
        kept_rows="count(*)",
        invoices="count(DISTINCT invoice_id)",
        amount=total("amount"),
    )


def stream_payment_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invoice's status after streaming all payment updates."""
    store = _replay_tables(
        spark, sf_dir, payments.start_payment_status, "payment_updates"
    )
    return (
        store.table(payments.PAYMENT_STATUS)
        .read(empty_as=payments.STATUS_COLUMNS)
        .drop("deciding")
    )


def stream_backlog_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bursts of resend attempts for each invoice."""
    store = _replay_tables(
        spark, sf_dir, backlog.start_backlog_bursts, "invoice_backlog"
    )
    return store.table(backlog.BACKLOG_BURSTS).read(empty_as=backlog.BURST_COLUMNS)
