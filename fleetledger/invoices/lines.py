"""Deduplicate, order and summarize invoice accounting rows, and join the summaries to the headers.

Rows are aggregated per invoice and staging run before the join, so the join to the headers is
one-to-one regardless of invoice size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.expressions import all_not_null, derive
from fleetledger.functions.text import ascii_upper, null_safe_concat
from fleetledger.invoices.findings import compute_invoice_findings, starts_line
from fleetledger.operators.ordered import (
    preceding_last,
    build_ordered_groups,
    running_row_number,
)
from fleetledger.operators.skew import salted_join
from fleetledger.sources.schemas import LINE_BUSINESS_COLUMNS

# A header's current rows are the staged rows with the same invoice id and run id.
STAGING_KEY = ["invoice_id", "run_id"]

_LEADING_ORDER = [
    "line_number",
    "po_distribution_id",
    "ccid",
    "amount",
    "discount",
    "tag",
]
# The remaining columns are tie-breakers, so a line's discount is always applied to the same row.
LINE_ORDER = _LEADING_ORDER + [
    name
    for name in LINE_BUSINESS_COLUMNS
    if name not in ["invoice_id", *_LEADING_ORDER]
]

# This purchasing system adds a two-character prefix to every PO number.
PREFIXING_SOURCE = "ARIBA"
PREFIX_LENGTH = 2

# The downstream ledger expects these exact line error messages.
COMPANY_ERROR_TEXT = ";distribution lines having different company code for "
UNMATCHED_PO_ERROR_TEXT = "---Matched with multiple PO "
MATCHED_PO_ERROR_TEXT = "--Matched with multiple PO "
BUCKET_ERROR_TEXT = ";Bucket code not found in bucket mapping table."
ERROR_TEXT_WIDTH = 2000


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Select the business columns and drop duplicate rows within each invoice and run."""
    return (
        lines.filter(all_not_null(*STAGING_KEY))
        .selectExpr(*LINE_BUSINESS_COLUMNS, "run_id")
        .distinct()
    )


def sequence_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each header's distinct current rows with `seq` (row number in line order) and `starts_line`."""
    staged_df = lines.filter(all_not_null(*STAGING_KEY))
    invoices = build_ordered_groups(
        staged_df, STAGING_KEY, LINE_ORDER, count_copies=True
    )
    numbered_df = invoices.scan(
        seq=running_row_number(), previous_line=preceding_last("line_number")
    ).rows()
    flagged_df = derive(
        numbered_df, starts_line=starts_line("line_number", "previous_line")
    )
    current_df = salted_join(
        flagged_df,
        headers.select(*STAGING_KEY),
        STAGING_KEY,
        "left_semi",
        like=staged_df,
    )
    return current_df.selectExpr(*LINE_BUSINESS_COLUMNS, "seq", "starts_line")


def summarize_lines(lines: DataFrame, all_staged: bool = False) -> DataFrame:
    """Return one row of findings and totals per invoice and run.

    With `all_staged`, return one row per invoice instead, across all runs and including duplicates.
    """
    key_cols = ["invoice_id"] if all_staged else STAGING_KEY
    invoices = build_ordered_groups(
        lines.filter(all_not_null(*key_cols)), key_cols, LINE_ORDER, count_copies=True
    )
    return compute_invoice_findings(invoices, count_repeats=all_staged)


def has_po_prefix(source_code: str) -> str:
    """Check whether PO numbers from this source have a prefix that must be stripped for the ledger."""
    return f"({ascii_upper(source_code)} <=> '{PREFIXING_SOURCE}')"


def with_line_summary(
    headers: DataFrame, summary: DataFrame, shuffle_by_invoice: bool = False
) -> DataFrame:
    """Left-join headers to their line summaries; `row_count` is null for headers with no rows.

    Adds the PO and area from the last active rows, and `line_error`, which is null if the rows are valid.
    With `shuffle_by_invoice`, the join shares its shuffle with other joins on the invoice id.
    """
    prefix_length = (
        f"IF({has_po_prefix('last_matched.interface_source_code')}, {PREFIX_LENGTH}, 0)"
    )
    summary = derive(
        summary,
        line_po_number=f"nullif(substring(last_unmatched.conv_po_num, 1 + {prefix_length}), '')",
        line_area_number="last_active.lookup_code",
    )
    return derive(
        _join_summary(headers, summary, shuffle_by_invoice),
        unmapped_rows="coalesce(unmapped_rows, 0)",
        line_error=_build_error_text(),
    )


def _join_summary(
    headers: DataFrame, summary: DataFrame, shuffle_by_invoice: bool
) -> DataFrame:
    join_keys = [name for name in STAGING_KEY if name in summary.columns]
    if not shuffle_by_invoice or "run_id" not in join_keys:
        return headers.join(summary, join_keys, "left")
    # Spark shuffles on every equi-join key. IS TRUE makes the run comparison a residual filter
    # over the invoice's summary rows, of which there is only one per run.
    join_condition = F.expr(
        "invoice_id = _staged_id AND (run_id = _staged_run) IS TRUE"
    )
    renamed_df = summary.withColumnsRenamed(
        {"invoice_id": "_staged_id", "run_id": "_staged_run"}
    )
    return headers.join(renamed_df, join_condition, "left").drop(
        "_staged_id", "_staged_run"
    )


def _build_error_text() -> str:
    """Build the combined error message for an invoice's lines.

    A PO change discards earlier errors, an unmapped bucket is reported only if it is the first
    error, and each subsequent company mismatch appends a message.
    """
    invoice_label = null_safe_concat(
        "'Invoice number '", "invoice_number", "'  Organization id '", "string(org_id)"
    )
    leading_error = f"""CASE WHEN last_change.matched THEN {invoice_label} || '{MATCHED_PO_ERROR_TEXT}'
                       WHEN NOT last_change.matched THEN {invoice_label} || '{UNMATCHED_PO_ERROR_TEXT}'
                       WHEN unmapped_before_mismatch THEN '{BUCKET_ERROR_TEXT}' END"""
    mismatch_count = (
        "coalesce(mismatches, 0) - coalesce(last_change.mismatches_so_far, 0)"
    )
    max_repeats = ERROR_TEXT_WIDTH // len(COMPANY_ERROR_TEXT) + 1
    mismatch_errors = f"repeat('{COMPANY_ERROR_TEXT}' || {invoice_label}, int(least({mismatch_count}, {max_repeats})))"
    return f"nullif(left({null_safe_concat(leading_error, mismatch_errors)}, {ERROR_TEXT_WIDTH}), '')"
