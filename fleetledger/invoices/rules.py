"""Extract rules, applied in one pass over selected worksheet rows. Every step is a projection, with no shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import ENCODED_ZERO, encode_overpunch
from fleetledger.functions.expressions import derive, literal, null_safe_isin
from fleetledger.invoices.checks import PLACEHOLDER_AREA, reset_incomplete_invoices
from fleetledger.invoices.releases import Release, next_status_expr
from fleetledger.invoices.selection import START_STATUS
from fleetledger.sources.schemas import (
    BUCKETS,
    EXTRACTED_STATE,
    HEADER_AMOUNTS,
    INVOICE_HEADERS,
)

# System user id recorded in `created_by` for rows that the extract inserts.
EXTRACT_USER = -1

# Maps each state column to the header column it is copied from when an invoice is inserted.
_COPIED_FROM_HEADER = {
    **{
        name: name
        for name in EXTRACTED_STATE
        if name in INVOICE_HEADERS
        and name
        not in ("invoice_id", "creation_date", "created_by", "last_update_date")
    },
    "payment_flag": "payment",
    "payment_date": "check_date",
    "vendor_number": "segment1",
    "organization": "org_name",
}

# Ledger code for a valid invoice: A adds it, P reports its payment, and null means nothing to report.
STATUS_CODE = """CASE WHEN start_status = 'Sent' THEN 'P'
                      WHEN start_status IS NULL OR (start_status = 'Error' AND header_payment = 'Y') THEN 'A' END"""


def _update_where(df: DataFrame, where: str, /, **assignments: str) -> DataFrame:
    """Set columns in the rows that match the condition, like SQL UPDATE."""
    return derive(
        df,
        **{
            name: f"IF({where}, {value}, {name})" for name, value in assignments.items()
        },
    )


def encoded_amounts(header_prefix: str = "") -> dict[str, str]:
    """Build overpunch expressions for header amounts and bucket totals. Totals that cannot be encoded become '0'."""
    totals = {f"frm_{bucket}": f"total_{bucket}" for bucket in BUCKETS} | {
        "sum_of_amounts": "total_cost"
    }
    return {
        **{
            f"frm_{name}": encode_overpunch(header_prefix + name)
            for name in HEADER_AMOUNTS
        },
        **{
            name: f"coalesce({encode_overpunch(amount)}, '0')"
            for name, amount in totals.items()
        },
        "format_zero": literal(ENCODED_ZERO),
    }


def seed(invoices: DataFrame, job_time: datetime) -> DataFrame:
    """Insert new invoices and reset stored ones with a null starting status. Adds `start_status` and `change`."""
    df = derive(
        invoices,
        start_status=START_STATUS,
        change=f"CASE WHEN NOT was_stored THEN 'inserted' WHEN {START_STATUS} IS NULL THEN 'reset' ELSE 'kept' END",
    )
    now = literal(job_time)
    header_values = {
        name: f"header_{source}" for name, source in _COPIED_FROM_HEADER.items()
    }
    audit_values = {
        "creation_date": now,
        "created_by": str(EXTRACT_USER),
        "last_update_date": now,
    }
    df = _update_where(
        df, "NOT was_stored", **header_values, **audit_values, error_flag="'N'"
    )
    return _update_where(
        df,
        "change = 'reset'",
        sent_status="'N'",
        error_desc="NULL",
        run_id="header_run_id",
        last_update_date=now,
    )


def decide_status(seeded: DataFrame, release: Release, job_time: datetime) -> DataFrame:
    """Update statuses from validation results and payment. Adds `outcome` and `new_status` (null if no transition)."""
    reads_lines = (
        "true"
        if release.rechecks_sent
        else null_safe_isin("start_status", [None, "N", "Error"])
    )
    df = derive(
        seeded,
        reads_lines=reads_lines,
        outcome=f"""CASE WHEN start_status = 'Error' AND header_payment = 'N' THEN 'skipped'
                         WHEN is_credit THEN 'credit'
                         WHEN start_status = 'Sent' AND header_payment = 'N' THEN 'skipped'
                         WHEN bad_vin THEN 'bad_vin'
                         WHEN {reads_lines} AND line_error IS NOT NULL THEN 'line_error'
                         ELSE 'passed' END""",
    )
    # An invalid invoice that is already paid in full can no longer be corrected in the source system.
    is_uncorrectable = f"header_payment = 'Y' AND {null_safe_isin('start_status', [None, 'Error', 'Sent'])}"
    df = derive(
        df,
        new_status=f"""CASE outcome WHEN 'credit' THEN 'Manual'
                                    WHEN 'line_error' THEN IF({is_uncorrectable}, 'Manual', 'Error')
                                    WHEN 'passed' THEN {next_status_expr(release.moves, "start_status", "header_payment")}
                       END""",
        inv_status_code=f"coalesce(IF(outcome = 'passed', {STATUS_CODE}, NULL), inv_status_code)",
    )
    has_error = "outcome IN ('credit', 'bad_vin', 'line_error')"
    df = _update_where(
        df, has_error, error_flag="'Y'", error_desc="coalesce(header_error, line_error)"
    )
    df = _update_where(
        df,
        "new_status IS NOT NULL",
        sent_status="new_status",
        last_update_date=literal(job_time),
    )
    return _update_where(
        df,
        "new_status = 'Paid'",
        payment_flag="header_payment",
        payment_date="header_check_date",
        run_id="IF(start_status = 'Sent', header_run_id, run_id)",
    )


def apply_totals(invoices: DataFrame, release: Release) -> DataFrame:
    """Set the bucket totals, encoded amounts, PO and area on valid invoices whose line rows were checked."""
    bucket_totals = {bucket: f"coalesce(total_{bucket}, 0)" for bucket in BUCKETS}
    if not release.stores_signed_ic:
        bucket_totals["ic"] = f"abs({bucket_totals['ic']})"
    return _update_where(
        invoices,
        "outcome = 'passed' AND reads_lines",
        **bucket_totals,
        **encoded_amounts("header_"),
        po_number="line_po_number",
        area_number=f"coalesce(line_area_number, '{PLACEHOLDER_AREA}')",
    )


def apply_backfill(invoices: DataFrame, release: Release) -> DataFrame:
    """Overwrite PO and area with the release's backfill candidates, regardless of the validation outcome."""
    assignments = {"po_number": f"coalesce({release.backfill_po}, po_number)"}
    if release.backfill_area:
        line_error_area = "IF(outcome = 'line_error', line_area_number, NULL)"
        assignments["area_number"] = (
            f"coalesce({release.backfill_area}, {line_error_area}, area_number)"
        )
    return derive(invoices, **assignments)


def apply_rules(
    worksheet: DataFrame, release: Release, job_time: datetime
) -> DataFrame:
    """Apply all rules, writing the results to the state columns and preserving the other worksheet columns."""
    with_status = decide_status(seed(worksheet, job_time), release, job_time)
    df = apply_backfill(apply_totals(with_status, release), release)
    if not release.checks_completeness:
        return df
    # The check is scoped to the header's region, so it skips rows stored under a different region.
    needs_check = (
        "(change <> 'kept' OR new_status IS NOT NULL) AND region = header_region"
    )
    return reset_incomplete_invoices(df, needs_check, release.missing_po_text)


def select_state_columns(worksheet: DataFrame) -> DataFrame:
    """Select only the columns stored in the extract state."""
    return worksheet.selectExpr(*EXTRACTED_STATE)
