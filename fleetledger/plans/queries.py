"""Trial runs of the jobs against a directory of input tables.

Each function runs the real job, writes its output to a new directory in shared scratch storage, and
returns the stored result. The input directory is not modified.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.functions.amounts import total
from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.invoices.releases import (
    FULL_PAYMENT_ONLY,
    INITIAL,
    MAX_BACKFILL,
    REPROCESS,
    STRICT,
    Release,
)
from fleetledger.period import CLOSING_TIME
from fleetledger.plans import (
    extract_calls,
    feed_ingest,
    invoice_staging,
    outbound,
    vehicle_upkeep,
)
from fleetledger.plans.daily_cycle import run_daily_cycle
from fleetledger.plans.invoice_cycle import run_invoice_cycle
from fleetledger.plans.invoice_extract import (
    RegionalExtract,
    extract_by_region,
    extract_until_stable,
    run_extract,
)
from fleetledger.plans.vehicle_load import VehicleLoad, load_vehicles
from fleetledger.sources.schemas import BUCKETS, ENCODED_AMOUNTS
from fleetledger.sources.scratch import new_scratch_path
from fleetledger.sources.store import Store
from fleetledger.vehicles.feed import LAYOUT
from fleetledger.vehicles.master import flag_retention_matches

_STATUS_COLUMNS = (
    """invoice_id region run_id sent_status inv_status_code payment_flag payment_date
                     error_flag error_desc po_number area_number""".split()
)


def vehicle_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all pending files and return the vehicle master."""
    store = Store.scratch(spark, sf_dir)
    load_vehicles(store, CLOSING_TIME)
    return store.read("vehicle_master").selectExpr(
        "run_id", *LAYOUT, "file_name", "org_id", "data_retention_flag"
    )


def vehicle_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a load and return each pending file's outcome, error text and unmapped countries."""
    report = load_vehicles(Store.scratch(spark, sf_dir), CLOSING_TIME).report()
    countries_expr = (
        "nullif(array_join(unmapped_countries, ','), '') AS unmapped_countries"
    )
    return report.selectExpr(
        "run_id", "file_name", "records", "outcome", "error_text", countries_expr
    )


def vehicle_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure after the master is published, restart the load and return row counts per run."""
    interrupted_store = Store.scratch(spark, sf_dir)
    VehicleLoad.begin(interrupted_store, CLOSING_TIME).publish_master()
    return load_vehicles(interrupted_store.reopened(), CLOSING_TIME).totals()


def vehicle_staging_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the pending feed, load its valid runs and return the master, typed staging and quarantine rows."""
    store = Store.scratch(spark, sf_dir)
    feed_ingest.stage_waiting_feed(store)
    load_vehicles(store, CLOSING_TIME, source=feed_ingest.VEHICLE_STAGING)
    columns = """run_id country unit license vin model mileage cv_indicator status_code delivery_date service_date
                 org_id file_name object_number created_by""".split()
    pending = feed_ingest.read_staged_and_quarantined(store)
    remaining = pending.selectExpr(
        "IF(reason IS NULL, 'staging', 'quarantine') AS place", *columns
    )
    return remaining.union(
        store.read("vehicle_master").selectExpr("'master'", *columns)
    )


def vehicle_drop_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate vehicles that a movement file loaded twice and return the master."""
    store = Store.scratch(spark, sf_dir)
    vehicle_upkeep.drop_duplicates(store)
    return store.read("vehicle_master").select(
        "run_id", "vin", "country", "unit", "license", "status_code"
    )


def vehicle_retention_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the retention list and return the master, flagging rows where one entry matches both unit and plate."""
    store = Store.scratch(spark, sf_dir)
    retention_list = store.read("retention_list")
    vehicle_upkeep.apply_retention_list(store)
    flagged = store.read("vehicle_master").select(
        "run_id", "vin", "country", "unit", "license", "data_retention_flag"
    )
    return flag_retention_matches(
        flagged, retention_list, ["unit", "license"], "listed_as_pair"
    )


def value_batch_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the queued value changes with their ledger batch numbers."""
    store = Store.scratch(spark, sf_dir)
    vehicle_upkeep.batch_value_changes(store)
    return store.read(vehicle_upkeep.VALUE_BATCHES).select(
        "batch_id", "action", "vs_value", "country", "batch_no"
    )


def value_set_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all queued changes and return the ledger's value set."""
    store = Store.scratch(spark, sf_dir)
    vehicle_upkeep.refresh_value_set(store)
    return store.read(vehicle_upkeep.VALUE_SET)


def vehicle_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record and return the version history of each vehicle's plate, area and status."""
    store = Store.scratch(spark, sf_dir)
    vehicle_upkeep.record_history(store)
    return store.read(vehicle_upkeep.VEHICLE_HISTORY)


def vehicle_daily_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one nightly vehicle cycle and return its control totals per country."""
    return (
        run_daily_cycle(spark, sf_dir, new_scratch_path(spark), CLOSING_TIME)
        .raise_on_failure()
        .totals()
    )


def _run_and_read_extract(
    spark: SparkSession, sf_dir: str, release: Release
) -> DataFrame:
    store = Store.scratch(spark, sf_dir)
    run_extract(store, CLOSING_TIME, release)
    return store.read("extract_state")


def invoice_extract_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after one pass over all staged invoices under the current rules."""
    return _run_and_read_extract(spark, sf_dir, REPROCESS).selectExpr(
        *_STATUS_COLUMNS, *BUCKETS, *ENCODED_AMOUNTS
    )


def invoice_extract_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after a pass that skips paid and manual invoices."""
    encoded_columns = ["frm_dealer_invoice_amt", "sum_of_amounts"]
    return _run_and_read_extract(spark, sf_dir, STRICT).selectExpr(
        *_STATUS_COLUMNS, *BUCKETS, *encoded_columns
    )


def invoice_extract_max_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after a pass that backfills the maximum PO and area and resends corrected errors."""
    return _run_and_read_extract(spark, sf_dir, MAX_BACKFILL).selectExpr(
        *_STATUS_COLUMNS, "sum_of_amounts"
    )


def invoice_extract_full_payment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after a pass that marks invoices as paid only when paid in full."""
    return _run_and_read_extract(spark, sf_dir, FULL_PAYMENT_ONLY).selectExpr(
        *_STATUS_COLUMNS, *BUCKETS
    )


def invoice_extract_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state under the initial release, which ignores regions and runs and counts duplicate rows."""
    return _run_and_read_extract(spark, sf_dir, INITIAL).selectExpr(
        *_STATUS_COLUMNS, *BUCKETS
    )


def invoice_extract_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure before a regional extract's first commit, restart it and count the status transitions."""
    interrupted = Store.scratch(spark, sf_dir)
    before = interrupted.read("extract_state").selectExpr(
        "invoice_id", "sent_status AS old_status", "true AS known"
    )
    attempt = RegionalExtract.begin(interrupted, CLOSING_TIME)
    for region in attempt.open_regions()[:1]:
        attempt.write_region(region)

    store = interrupted.reopened()
    extract_by_region(store, CLOSING_TIME)
    invoices = store.read("extract_state").join(before, "invoice_id", "left")
    return aggregate_by(
        derive(invoices, was_stored="known IS NOT NULL", new_status="sent_status"),
        ["region", "was_stored", "old_status", "new_status"],
        invoices="count(*)",
        flagged="count_if(error_flag = 'Y')",
        amount=total("dealer_invoice_amt"),
    )


def extract_call_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process every page of every region and run, and return the scope and result of each extract call."""
    store = Store.scratch(spark, sf_dir)
    extract_calls.process_extract_calls(store, CLOSING_TIME)
    return store.read(extract_calls.CALL_LOG).drop("served_at")


def invoice_rerun_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun the strict extract to convergence and return each invoice's final status and the last pass to change it."""
    store = Store.scratch(spark, sf_dir)
    passes = extract_until_stable(store, CLOSING_TIME)
    final_state = store.read("extract_state").join(passes, "invoice_id", "left")
    last_change_expr = "coalesce(last_changed_pass, 0) AS last_changed_pass"
    return final_state.selectExpr(
        "invoice_id", "sent_status", "error_flag", "error_desc", last_change_expr
    )


def invoice_reject_overlong(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values that exceed the extract's column widths, by invoice and column."""
    store = Store.scratch(spark, sf_dir)
    invoice_staging.validate_column_widths(store)
    return store.read(invoice_staging.OVERLONG_VALUES).drop("region")


def header_payment_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the restaged payments and return each staged header's payment details."""
    store = Store.scratch(spark, sf_dir)
    invoice_staging.merge_payment_updates(store)
    return store.read("invoice_headers").select(
        "invoice_id", "payment", "check_date", "updated_at"
    )


def backlog_reprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct backlog requests, resolved to staged invoices where possible."""
    store = Store.scratch(spark, sf_dir)
    invoice_staging.resolve_backlog(store)
    return store.read(invoice_staging.WORK_LIST).union(
        store.read(invoice_staging.UNRESOLVED_REQUESTS)
    )


def backlog_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the extract state after a pass over only the invoices with a resend request in the backlog."""
    store = Store.scratch(spark, sf_dir)
    invoice_staging.resolve_backlog(store)
    run_extract(store, CLOSING_TIME, work_list=store.read(invoice_staging.WORK_LIST))
    return store.read("extract_state").selectExpr(*_STATUS_COLUMNS, "sum_of_amounts")


def invoice_outbound_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all sent and paid invoices and return the control totals decoded from the written files."""
    return outbound.send_invoices(Store.scratch(spark, sf_dir), CLOSING_TIME)


def invoice_daily_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge payments, run the extract and return the control totals of the outbound files."""
    return run_invoice_cycle(Store.scratch(spark, sf_dir), CLOSING_TIME)
