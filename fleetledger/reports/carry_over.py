"""Audit stale values that a row-by-row extract carries over between invoices.

A procedural extract iterates over the invoices of a region and run in ascending ID order without
resetting its PO number, PO source, area and status code. An invoice that does not set one of these
inherits the previous value. This library never does that; the audit identifies which invoices already
in a ledger may be affected, and which invoice each value came from.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetledger.invoices.checks import IS_OVERLONG, PLACEHOLDER_AREA
from fleetledger.invoices.lines import PREFIX_LENGTH, has_po_prefix
from fleetledger.invoices.releases import REPROCESS
from fleetledger.invoices.rules import STATUS_CODE, apply_rules
from fleetledger.invoices.selection import select_invoices
from fleetledger.operators.ordered import (
    running_last,
    build_ordered_groups,
    running_sum,
)
from fleetledger.sources.scratch import materialize


def find_carry_overs(worksheet: DataFrame, job_time: datetime) -> DataFrame:
    """Return one row per invoice and `field` where `carried_value` would overwrite `own_value`.

    `from_invoice_id` identifies the invoice the value came from. If an invoice's own PO is truncated
    because of a stale PO source, it identifies the earlier invoice that set that source.
    """
    invoices = materialize(_compute_carry_over_values(worksheet, job_time))
    running_values = (
        build_ordered_groups(invoices, ["region", "run_id"], ["invoice_id"])
        .scan(
            source=running_last("sets_source"),
            area=running_last("sets_area"),
            code=running_last("sets_code"),
        )
        # While the PO source uses a prefix, each passing invoice strips another prefix length from the carried PO.
        .derive(cuts=f"int(passed AND {has_po_prefix('source.value')})")
        .scan(cuts_so_far=running_sum("cuts"))
        .scan(
            po=running_last("sets_po"),
            cuts_before=running_last("IF(sets_po IS NULL, NULL, cuts_so_far - cuts)"),
        )
        .rows()
    )

    stripped_length = (
        f"int(least({PREFIX_LENGTH} * (cuts_so_far - cuts_before), length(po.value)))"
    )
    fields = f"""
        'po_number', po_number,
            IF(stores_totals AND single_po IS NULL, nullif(substring(po.value, {stripped_length} + 1), ''), po_number),
            IF(po.invoice_id = invoice_id, source.invoice_id, po.invoice_id),
        'area_number', area_number,
            coalesce(area.value, IF(stores_totals, '{PLACEHOLDER_AREA}', area_number)), area.invoice_id,
        'inv_status_code', inv_status_code,
            IF(passed, code.value, inv_status_code), code.invoice_id"""
    unpivoted = running_values.selectExpr(
        "invoice_id",
        "region",
        "run_id",
        f"stack(3, {fields}) AS (field, own_value, carried_value, from_invoice_id)",
    )
    return unpivoted.filter(
        "from_invoice_id <> invoice_id AND own_value IS DISTINCT FROM carried_value"
    )


def _compute_carry_over_values(worksheet: DataFrame, job_time: datetime) -> DataFrame:
    """Compute each processed invoice's correct results and the values it would carry over to the next invoice."""

    def build_carry_expr(name: str, condition: str, value: str) -> str:
        return f"IF({condition}, struct(invoice_id, {value} AS value), NULL) AS sets_{name}"

    processed = select_invoices(worksheet, REPROCESS).filter(f"NOT {IS_OVERLONG}")
    lines_read = "reads_lines AND outcome IN ('passed', 'line_error')"
    has_area = f"single_area IS NOT NULL OR ({lines_read} AND last_active IS NOT NULL)"
    return apply_rules(processed, REPROCESS, job_time).selectExpr(
        "invoice_id",
        "header_region AS region",
        "header_run_id AS run_id",
        "po_number",
        "area_number",
        "inv_status_code",
        "single_po",
        "outcome = 'passed' AS passed",
        "outcome = 'passed' AND reads_lines AS stores_totals",
        build_carry_expr(
            "po",
            f"{lines_read} AND last_unmatched IS NOT NULL",
            "last_unmatched.conv_po_num",
        ),
        build_carry_expr(
            "source",
            f"{lines_read} AND last_matched IS NOT NULL",
            "last_matched.interface_source_code",
        ),
        build_carry_expr("area", has_area, "coalesce(single_area, line_area_number)"),
        build_carry_expr(
            "code", f"outcome = 'passed' AND {STATUS_CODE} IS NOT NULL", STATUS_CODE
        ),
    )
