"""Command-line interface with one subcommand per job. All jobs take an input and an output directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetledger.invoices import backlog, selection
from fleetledger.invoices import queries as invoice_queries
from fleetledger.invoices.releases import RELEASES, REPROCESS, STRICT
from fleetledger.models import queries as model_queries
from fleetledger.plans import (
    feed_ingest,
    invoice_extract,
    invoice_staging,
    migrations,
    outbound,
    vehicle_upkeep,
)
from fleetledger.plans import queries as plan_queries
from fleetledger.plans.daily_cycle import DailyCycle
from fleetledger.plans.extract_calls import Call, process_extract_calls
from fleetledger.plans.invoice_cycle import run_invoice_cycle
from fleetledger.plans.staging_archive import archive_settled
from fleetledger.plans.vehicle_load import RAW_FEED, load_vehicles
from fleetledger.reports import queries as report_queries
from fleetledger.session import build_session
from fleetledger.sketches import queries as sketch_queries
from fleetledger.sources.deliveries import append_new_files
from fleetledger.sources.schemas import TABLES
from fleetledger.sources.store import Store
from fleetledger.streaming import backlog as backlog_streams
from fleetledger.streaming import invoices as invoice_streams
from fleetledger.streaming import payments as payment_streams
from fleetledger.streaming import queries as stream_queries
from fleetledger.streaming import vehicles as vehicle_streams
from fleetledger.streaming.landing import read_landing
from fleetledger.vehicles import queries as vehicle_queries
from fleetledger.vehicles.value_sets import BATCH_SIZE

Query = Callable[[SparkSession, str], DataFrame]
Job = Callable[[Store, argparse.Namespace], object]

_QUERY_MODULES = (
    vehicle_queries,
    invoice_queries,
    plan_queries,
    report_queries,
    stream_queries,
    sketch_queries,
    model_queries,
)

# Maps each streaming job to its start function and the tables whose landing directories it reads.
STREAMS = {
    "vehicle-master": (vehicle_streams.start_vehicle_master, ["vehicle_feed"]),
    "value-changes": (vehicle_streams.start_value_changes, ["vehicle_feed"]),
    "fleet-movements": (vehicle_streams.start_fleet_movements, ["vehicle_feed"]),
    "invoice-extract": (invoice_streams.start_invoice_extract, ["invoice_headers"]),
    "header-line-match": (
        invoice_streams.start_header_line_match,
        ["invoice_headers", "invoice_lines"],
    ),
    "line-dedup": (invoice_streams.start_line_dedup, ["invoice_lines"]),
    "payment-status": (payment_streams.start_payment_status, ["payment_updates"]),
    "backlog-bursts": (backlog_streams.start_backlog_bursts, ["invoice_backlog"]),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_command(
    subparsers, name: str, description: str, job: Job, timed: bool = False
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.add_argument(
        "--input",
        help="folder with the starting tables as <name>.parquet; never written to",
    )
    parser.add_argument(
        "--output", required=True, help="folder that holds the changes of all jobs"
    )
    if timed:
        help_text = (
            "stamps the rows and names the run: repeat it to resume after a stop"
        )
        parser.add_argument(
            "--job-time", type=datetime.fromisoformat, required=True, help=help_text
        )
    parser.set_defaults(job=job)
    return parser


def _add_region_and_run_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--region", help="by default all regions")
    parser.add_argument("--run", help="staging run; by default all")


def _add_feed_jobs(subparsers) -> None:
    queue = _add_command(
        subparsers,
        "queue-feed",
        "add delivered fixed-width files to the records that wait for the load",
        lambda store, args: feed_ingest.queue_feed_files(store, args.landing),
    )
    ingest = _add_command(
        subparsers,
        "ingest-feed",
        "cut delivered fixed-width files into typed staging, quarantining bad records",
        lambda store, args: feed_ingest.ingest_feed_files(store, args.landing),
    )
    for parser in (queue, ingest):
        parser.add_argument(
            "--landing",
            required=True,
            help="folder with one run_id=<run> subfolder per feed run",
        )
    _add_command(
        subparsers,
        "stage-feed",
        "move the waiting raw records into typed staging, quarantining bad records",
        lambda store, args: feed_ingest.stage_waiting_feed(store),
    )
    discard = _add_command(
        subparsers,
        "discard-runs",
        "drop the waiting and quarantined records of damaged runs before they are delivered again",
        lambda store, args: feed_ingest.discard_runs(store, args.runs),
    )
    discard.add_argument("runs", type=int, nargs="+")
    _add_command(
        subparsers,
        "record-history",
        "add the waiting feed to the vehicles' history, before a load consumes it",
        lambda store, args: vehicle_upkeep.record_history(store),
    )


def _add_vehicle_jobs(subparsers) -> None:
    load = _add_command(
        subparsers,
        "load-vehicles",
        "load waiting feed runs into the vehicle master",
        lambda store, args: load_vehicles(store, args.job_time, args.runs, args.source),
        timed=True,
    )
    sources = (RAW_FEED, feed_ingest.VEHICLE_STAGING)
    load.add_argument(
        "--source",
        choices=sources,
        default=RAW_FEED,
        help="the raw records or typed staging",
    )
    dedup = _add_command(
        subparsers,
        "drop-duplicates",
        "drop the surplus row of vehicles that a movement file loaded twice",
        lambda store, args: vehicle_upkeep.drop_duplicates(store, args.runs),
    )
    _add_command(
        subparsers,
        "flag-retention",
        "flag the vehicles on the retention list and empty it",
        lambda store, args: vehicle_upkeep.apply_retention_list(store),
    )
    batch_values = _add_command(
        subparsers,
        "batch-values",
        "cut queued value changes into numbered batches",
        lambda store, args: vehicle_upkeep.batch_value_changes(
            store, args.runs, args.batch_size
        ),
    )
    cycle = _add_command(
        subparsers,
        "vehicle-cycle",
        "load, drop duplicates, flag retention and batch the value changes",
        lambda store, args: DailyCycle(store, args.job_time, args.batch_size)
        .run()
        .raise_on_failure(),
        timed=True,
    )
    _add_command(
        subparsers,
        "apply-values",
        "bring the value set up to date with the queued changes",
        lambda store, args: vehicle_upkeep.refresh_value_set(store),
    )
    for parser in (load, dedup, batch_values):
        parser.add_argument(
            "--runs", type=int, nargs="+", help="feed runs to work on; by default all"
        )
    for parser in (batch_values, cycle):
        parser.add_argument("--batch-size", type=int, default=BATCH_SIZE)


def _ingest_invoices(store: Store, args: argparse.Namespace) -> None:
    if args.headers:
        invoice_staging.ingest_headers(store, args.headers)
    if args.lines:
        invoice_staging.ingest_lines(store, args.lines)


def _extract(store: Store, args: argparse.Namespace) -> None:
    work_list = None
    if args.backlog:
        invoice_staging.resolve_backlog(store)
        work_list = store.read(invoice_staging.WORK_LIST)
    scope = selection.Scope(args.region, args.run, args.offset, args.limit)
    invoice_extract.run_extract(
        store, args.job_time, RELEASES[args.release], scope, work_list
    )


def _serve_calls(store: Store, args: argparse.Namespace) -> None:
    calls = args.call and [
        Call(region, run_id, int(offset)) for region, run_id, offset in args.call
    ]
    process_extract_calls(store, args.job_time, args.page_size, calls)


def _count_invoices(store: Store, args: argparse.Namespace) -> None:
    headers = store.read("invoice_headers")
    state = store.read("extract_state")
    counts = selection.count_invoices(
        headers, state, args.region, args.run, args.page_size
    )
    store.table("invoice_counts").replace(counts)


def _list_backlog(store: Store, args: argparse.Namespace) -> None:
    store.table("backlog_lists").replace(
        backlog.build_region_lists(store.read("invoice_backlog"), args.runs)
    )


def _add_staging_jobs(subparsers) -> None:
    ingest = _add_command(
        subparsers,
        "ingest-invoices",
        "stage delivered header and line files",
        _ingest_invoices,
    )
    ingest.add_argument("--headers", help="folder of header CSV files")
    ingest.add_argument("--lines", help="folder of line CSV files")
    _add_command(
        subparsers,
        "merge-payments",
        "merge restaged payments into header staging",
        lambda store, args: invoice_staging.merge_payment_updates(store),
    )
    _add_command(
        subparsers,
        "archive-invoices",
        "move paid and manual invoices from staging to the archive",
        lambda store, args: archive_settled(store),
    )
    count = _add_command(
        subparsers,
        "count-invoices",
        "write invoice_counts: invoices and pages to extract",
        _count_invoices,
    )
    _add_region_and_run_args(count)
    count.add_argument("--page-size", type=int, default=selection.PAGE_SIZE)
    list_backlog = _add_command(
        subparsers,
        "list-backlog",
        "write backlog_lists: what to ask the source for again",
        _list_backlog,
    )
    list_backlog.add_argument(
        "--runs", nargs="+", help="invoice runs to list; by default all"
    )


def _add_extract_jobs(subparsers) -> None:
    extract = _add_command(
        subparsers,
        "extract",
        "check, total and advance staged invoices",
        _extract,
        timed=True,
    )
    _add_region_and_run_args(extract)
    extract.add_argument(
        "--offset", type=int, default=0, help="invoices to skip in each region"
    )
    extract.add_argument(
        "--limit", type=int, help="invoices to take in each region; by default all"
    )
    extract.add_argument(
        "--backlog",
        action="store_true",
        help="only the invoices that the backlog asks for",
    )
    calls = _add_command(
        subparsers,
        "serve-calls",
        "extract by region, run and page, and log each call",
        _serve_calls,
        True,
    )
    calls.add_argument(
        "--call",
        nargs=3,
        action="append",
        metavar=("REGION", "RUN", "OFFSET"),
        help="by default all",
    )
    calls.add_argument("--page-size", type=int, default=selection.PAGE_SIZE)
    by_region = _add_command(
        subparsers,
        "extract-by-region",
        "run the extract with one commit per region",
        lambda store, args: invoice_extract.extract_by_region(
            store, args.job_time, RELEASES[args.release]
        ),
        timed=True,
    )
    settle = _add_command(
        subparsers,
        "settle",
        "repeat the extract until no status changes",
        lambda store, args: invoice_extract.extract_until_stable(
            store, args.job_time, RELEASES[args.release]
        ),
        timed=True,
    )
    _add_command(
        subparsers,
        "send",
        "write and prove the outbound files",
        lambda store, args: outbound.send_invoices(store, args.job_time),
        timed=True,
    )
    cycle = _add_command(
        subparsers,
        "invoice-cycle",
        "merge payments, extract, and send what has changed",
        lambda store, args: run_invoice_cycle(
            store, args.job_time, RELEASES[args.release]
        ),
        timed=True,
    )
    for parser, default in (
        (extract, REPROCESS),
        (by_region, REPROCESS),
        (cycle, REPROCESS),
        (settle, STRICT),
    ):
        parser.add_argument(
            "--release",
            choices=RELEASES,
            default=default.name,
            help="whose rules to apply",
        )


def _stream(store: Store, args: argparse.Namespace) -> None:
    start_stream, tables = STREAMS[args.name]
    streams = [
        read_landing(store.spark, args.landing, table, args.files_per_batch)
        for table in tables
    ]
    start_stream(store, *streams, interval=args.interval).awaitTermination()


def _query(store: Store, args: argparse.Namespace) -> None:
    if not store.input_dir:
        raise ValueError("a query needs --input")
    discover_queries()[args.name](store.spark, store.input_dir).write.parquet(
        store.path(f"{args.name}.parquet")
    )


def _add_other_jobs(subparsers) -> None:
    stream = _add_command(
        subparsers, "stream", "run a streaming job on landing folders", _stream
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per table",
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the job ends once it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int)

    query = _add_command(
        subparsers,
        "query",
        "write a ready-made query on the input folder to <name>.parquet",
        _query,
    )
    query_names = sorted(discover_queries())
    query.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )

    add_rows = _add_command(
        subparsers,
        "add-rows",
        "append delivered Parquet rows, such as new feed runs or retention entries, to an input table",
        lambda store, args: append_new_files(store, args.table, args.path),
    )
    add_rows.add_argument("table", choices=TABLES)
    add_rows.add_argument("path")
    export = _add_command(
        subparsers,
        "export",
        "write the current tables as plain Parquet, which can serve as a new input folder",
        lambda store, args: store.export(args.to, args.tables),
    )
    export.add_argument("--to", required=True)
    export.add_argument(
        "--tables", nargs="+", help="by default all input tables that the store holds"
    )

    _add_command(
        subparsers,
        "add-run-id",
        "add the run id to old staging",
        lambda store, args: migrations.add_run_id(store),
    )
    _add_command(
        subparsers,
        "retype-run-id",
        "turn run ids into text",
        lambda store, args: migrations.retype_run_id(store),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `job` to its handler."""
    parser = argparse.ArgumentParser(
        prog="fleetledger", description="Fleet accounting jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for add_jobs in (
        _add_feed_jobs,
        _add_vehicle_jobs,
        _add_staging_jobs,
        _add_extract_jobs,
        _add_other_jobs,
    ):
        add_jobs(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Exceptions propagate so that the scheduler sees a non-zero exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetledger").setLevel(logging.INFO)
    args.job(
        Store(
            SparkSession.getActiveSession() or build_session(), args.input, args.output
        ),
        args,
    )
    return 0
