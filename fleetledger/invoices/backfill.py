"""PO and area backfill from an invoice's rows across all runs, overriding the values from its last rows."""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, aggregate_by

BACKFILL_INPUTS = ("invoice_id", "line_type", "po_segment1", "lookup_code")

_ITEM_PO = "CASE WHEN line_type = 'ITEM' THEN po_segment1 END"


def compute_backfill_candidates(
    lines: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return one row per invoice with the candidate values for each backfill rule.

    `single_po` and `single_area` are set if there is exactly one PO across item rows and exactly one
    area across all rows. `max_po` and `max_area` are the maximum of each. `unanimous_po` is set if every
    item row has the same non-null PO. Distinct counts are optional because they need a second shuffle.
    """
    df = lines.filter("invoice_id IS NOT NULL").selectExpr(
        "invoice_id",
        f"{_ITEM_PO} AS po",
        "lookup_code AS area",
        "line_type <=> 'ITEM' AS is_item",
    )
    has_single_po_and_area = "min(po) = max(po) AND min(area) = max(area)"
    count_aggs = (
        {"po_count": "count(DISTINCT po)", "area_count": "count(DISTINCT area)"}
        if with_counts
        else {}
    )
    return aggregate_by(
        df,
        ["invoice_id"],
        **count_aggs,
        single_po=f"CASE WHEN {has_single_po_and_area} THEN max(po) END",
        single_area=f"CASE WHEN {has_single_po_and_area} THEN max(area) END",
        max_po="max(po)",
        max_area="max(area)",
        unanimous_po="CASE WHEN min(po) = max(po) AND count(po) = count_if(is_item) THEN max(po) END",
    )


def build_backfill_report(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each header's distinct PO and area counts and its `single_*` and `max_*` backfill candidates."""
    candidates = compute_backfill_candidates(lines, with_counts=True).drop(
        "unanimous_po"
    )
    invoices = headers.select("invoice_id").join(candidates, "invoice_id", "left")
    return derive(
        invoices, po_count="coalesce(po_count, 0)", area_count="coalesce(area_count, 0)"
    )
