"""Read-only report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.invoices.releases import EARLIER_RELEASES, STRICT
from fleetledger.invoices.worksheet import EXTRACT_INPUTS, build_worksheet
from fleetledger.period import CLOSING_TIME
from fleetledger.reports import (
    costs,
    fleet_matching,
    purchase_orders,
    staging,
    suppliers,
)
from fleetledger.reports.carry_over import find_carry_overs
from fleetledger.reports.release_changes import compare_releases
from fleetledger.sources.schemas import read_table, read_tables
from fleetledger.vehicles.feed import parse_listed_records, parse_records

_STAGING_TABLES = ("invoice_headers", "invoice_lines")


def invoice_amount_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each invoice's line totals against its header amount and tax."""
    return staging.reconcile_amounts(*read_tables(spark, sf_dir, *_STAGING_TABLES))


def invoice_staging_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each invoice's current, duplicate and other staged lines, and report headers without lines."""
    return staging.audit_staging(*read_tables(spark, sf_dir, *_STAGING_TABLES))


def invoice_restage_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff each restaged invoice's lines against the previously staged version."""
    return staging.diff_restaged_lines(*read_tables(spark, sf_dir, *_STAGING_TABLES))


def duplicate_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate supplier invoices that might be paid twice."""
    return suppliers.find_duplicate_invoices(
        read_table(spark, sf_dir, "invoice_headers")
    )


def credit_note_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each credit note to the purchase it offsets and report the remaining balance."""
    return suppliers.match_credit_notes(read_table(spark, sf_dir, "invoice_headers"))


def open_invoice_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report open invoice aging at period close, per region and supplier."""
    return suppliers.age_open_invoices(
        read_table(spark, sf_dir, "extract_state"), CLOSING_TIME.date()
    )


def purchase_order_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amounts billed and paid against each purchase order."""
    return purchase_orders.compute_order_spend(
        *read_tables(spark, sf_dir, *_STAGING_TABLES)
    )


def purchase_order_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster purchase orders linked by shared invoices so their errors can be resolved together."""
    return purchase_orders.find_order_clusters(
        read_table(spark, sf_dir, "invoice_lines")
    )


def cost_bucket_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up sent and paid cost per bucket by region, organization and month, with subtotals."""
    return costs.roll_up_buckets(read_table(spark, sf_dir, "extract_state"))


def vehicle_acquisition_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vehicle acquisition costs by country and model."""
    return costs.compute_acquisition_costs(
        *read_tables(spark, sf_dir, *_STAGING_TABLES, "vehicle_master")
    )


def invoice_vehicle_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each VIN was invoiced, delivered or both."""
    *tables, feed = read_tables(
        spark,
        sf_dir,
        "invoice_headers",
        "extract_state",
        "vehicle_master",
        "vehicle_feed",
    )
    return fleet_matching.reconcile_vins(*tables, parse_records(feed))


def invoice_vehicle_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest feed record for each invoice's vehicle as of the time the invoice was staged."""
    headers, feed, runs = read_tables(
        spark, sf_dir, "invoice_headers", "vehicle_feed", "feed_runs"
    )
    return fleet_matching.join_vehicles_as_of_staging(
        headers, parse_listed_records(feed, runs)
    )


def vin_repair_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest corrections for mistyped invoice VINs by fuzzy matching against the vehicle master."""
    return fleet_matching.suggest_vins(
        *read_tables(spark, sf_dir, "invoice_headers", "vehicle_master")
    )


def extract_mode_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find invoices whose results differ when paid and manual invoices are reprocessed instead of treated as final."""
    columns = ["sent_status", "error_desc", "po_number", "area_number", "bo"]
    diff = compare_releases(
        *read_tables(spark, sf_dir, *EXTRACT_INPUTS), [STRICT], CLOSING_TIME, columns
    )
    status_exprs = [
        "current.sent_status AS reprocess_status",
        "other.sent_status AS strict_status",
    ]
    return diff.selectExpr("invoice_id", *status_exprs, "differences")


def extract_release_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each earlier release, find invoices whose results would change on upgrading to the current rules."""
    diff = compare_releases(
        *read_tables(spark, sf_dir, *EXTRACT_INPUTS), EARLIER_RELEASES, CLOSING_TIME
    )
    status_exprs = [
        "other.sent_status AS release_status",
        "current.sent_status AS current_status",
    ]
    return diff.selectExpr("release", "invoice_id", *status_exprs, "differences")


def extract_carry_over_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find invoices that would inherit another invoice's PO, area or status code in a row-by-row extract."""
    return find_carry_overs(
        build_worksheet(*read_tables(spark, sf_dir, *EXTRACT_INPUTS)), CLOSING_TIME
    )
