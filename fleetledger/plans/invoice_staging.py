"""Jobs that load and prepare the invoice staging tables before an extract."""

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import total
from fleetledger.functions.expressions import derive, literal, aggregate_by
from fleetledger.invoices import backlog, checks, payments
from fleetledger.invoices.worksheet import EXTRACT_INPUTS, build_width_worksheet
from fleetledger.sources.csv_files import read_csv
from fleetledger.sources.deliveries import Delivery, iter_pending_deliveries
from fleetledger.sources.schemas import INVOICE_HEADERS, TABLES
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store

STAGING_QUARANTINE = "invoice_staging_quarantine"
PAYMENT_QUARANTINE = "payment_quarantine"
ACCEPTED_HEADERS = "accepted_headers"
REJECTED_HEADERS = "rejected_headers"
OVERLONG_VALUES = "overlong_values"
WORK_LIST = "backlog_work_list"
UNRESOLVED_REQUESTS = "backlog_unresolved"

# Control total inputs per staging table: the amount column, and the free-text columns whose lengths are summed.
_CONTROL_TOTAL_COLUMNS = {
    "invoice_headers": (
        "dealer_invoice_amt",
        ("invoice_number", "vin", "vendor_name", "attribute1"),
    ),
    "invoice_lines": ("amount", ("conv_po_num", "tag")),
}


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Deduplicate headers by invoice id, keeping the most recently updated one."""
    version_struct = f"struct(last_update_date, creation_date, struct({', '.join(INVOICE_HEADERS)}) AS header)"
    return aggregate_by(
        headers, ["invoice_id"], latest=f"max({version_struct})"
    ).select("latest.header.*")


def ingest_headers(store: Store, landing_dir: str) -> None:
    """Upsert headers from new files under `landing_dir` by invoice id."""
    for delivery in iter_pending_deliveries(
        store, "invoice_headers", landing_dir, "csv"
    ):
        valid_headers = _parse_and_quarantine(
            store, "invoice_headers", delivery, needs_id=True
        )
        store.table("invoice_headers").upsert(
            get_latest_headers(valid_headers), ["invoice_id"], delivery.label
        )


def ingest_lines(store: Store, landing_dir: str) -> None:
    """Append invoice lines from new files under `landing_dir`, partitioned by run. Duplicates are kept."""
    for delivery in iter_pending_deliveries(store, "invoice_lines", landing_dir, "csv"):
        valid_lines = _parse_and_quarantine(
            store, "invoice_lines", delivery, needs_id=False
        )
        store.table("invoice_lines").append(
            valid_lines, delivery.label, partition_by="run_id"
        )


def _parse_and_quarantine(
    store: Store, table_name: str, delivery: Delivery, needs_id: bool
) -> DataFrame:
    """Fully parse a delivery once, quarantine the invalid rows and return the valid ones."""
    reason_expr = f"""CASE WHEN unreadable IS NOT NULL THEN 'unreadable'
                      WHEN {needs_id} AND invoice_id IS NULL THEN 'no_invoice_id' END"""
    parsed = read_csv(store.spark, delivery.files, TABLES[table_name])
    flagged = materialize(
        derive(
            parsed,
            reason=reason_expr,
            file_path=f"IF({reason_expr} IS NULL, NULL, file_path)",
        )
    )
    content_expr = f"coalesce(unreadable, to_json(struct({', '.join(TABLES[table_name])}))) AS content"
    invalid = flagged.filter("reason IS NOT NULL").selectExpr(
        f"'{table_name}' AS table_name", "file_path", content_expr, "reason"
    )
    store.table(STAGING_QUARANTINE).append(invalid, delivery.label)
    return flagged.filter("reason IS NULL").selectExpr(*TABLES[table_name])


def compute_staging_totals(store: Store) -> DataFrame:
    """Compute control totals per run for staged headers and lines, to reconcile with the sender's totals."""
    header_totals, line_totals = (
        aggregate_by(
            derive(
                store.table(table_name).read(empty_as=TABLES[table_name]),
                table_name=literal(table_name),
            ),
            ["table_name", "run_id"],
            row_count="count(*)",
            invoices="count(DISTINCT invoice_id)",
            amount=total(amount_column),
            text_chars=f"sum(length(concat_ws('', {', '.join(text_columns)})))",
        )
        for table_name, (amount_column, text_columns) in _CONTROL_TOTAL_COLUMNS.items()
    )
    return header_totals.union(line_totals)


def merge_payment_updates(store: Store, label: str | None = None) -> None:
    """Merge the latest restaged payments into header staging and quarantine updates that match no header."""
    headers = store.read("invoice_headers")
    updates = store.read("payment_updates")
    store.table(PAYMENT_QUARANTINE).replace(
        payments.find_invalid_updates(headers, updates), label
    )
    store.table("invoice_headers").replace(
        payments.merge_payments(headers, updates), label
    )


def validate_column_widths(store: Store) -> None:
    """Split all headers into accepted and rejected tables, and record the values that exceed their column width."""
    headers, lines, state = map(store.read, EXTRACT_INPUTS)
    store.table(OVERLONG_VALUES).replace(
        checks.find_overlong_values(build_width_worksheet(headers, lines, state))
    )

    overlong = store.read(OVERLONG_VALUES)
    store.table(ACCEPTED_HEADERS).replace(
        headers.join(overlong, "invoice_id", "left_anti")
    )
    store.table(REJECTED_HEADERS).replace(
        headers.join(overlong, "invoice_id", "left_semi")
    )


def resolve_backlog(store: Store) -> None:
    """Write backlog requests that resolve to staged invoices to the work list, and the rest to the unresolved table."""
    tables = map(store.read, ("invoice_backlog", "invoice_headers", "extract_state"))
    requests = materialize(backlog.resolve_requests(*tables))
    store.table(WORK_LIST).replace(requests.filter("resolution = 'found'"))
    store.table(UNRESOLVED_REQUESTS).replace(requests.filter("resolution <> 'found'"))
