"""Validation errors, cost totals and last values from an ordered scan of each invoice's accounting rows.

The first row with both an organization and a company code determines the invoice's company. Rows that
differ from it are mismatches; all other non-tax rows are active. PO-matched and unmatched active rows
form two separate sequences, and a row is a PO change if its PO differs from that of the previous row
in its sequence. A line's discount applies to its first row only.
"""

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import cast_to_total_type
from fleetledger.functions.expressions import (
    all_not_null,
    derive,
    literal,
    aggregate_by,
)
from fleetledger.invoices.checks import MAX_LINE_LENGTH_AGGS
from fleetledger.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    running_first,
    preceding_last,
    preceding_sum,
    running_sum,
    with_running_aggregates,
)
from fleetledger.sources.schemas import BUCKET_CODES, BUCKETS, COST_BUCKETS
from fleetledger.sources.scratch import materialize

# Maps each total column to its filter on the `bucket` index. A total with no matching rows is null.
TOTALS = {
    **{f"total_{name}": f"bucket = {index}" for index, name in enumerate(BUCKETS)},
    "total_cost": f"bucket IN {tuple(map(BUCKETS.index, COST_BUCKETS))}",
}

_BUCKET_NUMBER = f"CASE tag {' '.join(f'WHEN {literal(code)} THEN {n}' for n, code in enumerate(BUCKET_CODES))} END"
_ROW_COMPANY = (
    f"IF({all_not_null('org_id', 'segment1')}, struct(org_id, segment1), NULL)"
)
_UNMATCHED = "active AND NOT matched"
_MATCHED = "active AND matched"
_UNMAPPED = "active AND bucket IS NULL"
# The row position of a PO change determines which errors remain in the error message.
_ROW_POSITION = "struct(seq, matched, mismatches_so_far)"

_FINDING_AGGS = {
    "row_count": "sum(weight)",
    "mismatches": "max(mismatches_so_far)",
    "rows_before_mismatch": "sum(IF(mismatches_so_far = 0, weight, 0))",
    "unmatched_changes": "count_if(po_change AND NOT matched)",
    "matched_changes": "count_if(po_change AND matched)",
    "last_change": f"max({_ROW_POSITION}) FILTER (WHERE po_change)",
    "unmapped_rows": f"count_if({_UNMAPPED})",
    "unmapped_before_mismatch": f"bool_or({_UNMAPPED} AND mismatches_so_far = 0)",
    "last_unmatched": f"max_by(struct(conv_po_num), seq) FILTER (WHERE {_UNMATCHED})",
    "last_matched": f"max_by(struct(po_header_id, interface_source_code), seq) FILTER (WHERE {_MATCHED})",
    "last_active": "max_by(struct(lookup_code), seq) FILTER (WHERE active)",
    **MAX_LINE_LENGTH_AGGS,
    **{
        name: cast_to_total_type(f"sum(cost) FILTER (WHERE {condition})")
        for name, condition in TOTALS.items()
    },
}


def starts_line(line_number: str, previous_line: str) -> str:
    """Check whether a row is the first of its line.

    The previous line number defaults to 0, so a leading line 0 never has its discount applied.
    """
    return f"({line_number} <> coalesce({previous_line}, 0)) IS TRUE"


def compute_invoice_findings(invoices: OrderedGroups, count_repeats: bool) -> DataFrame:
    """Return one row of findings and totals per invoice, given its distinct rows and their `copies` counts."""
    if count_repeats:
        invoices = invoices.derive(
            weight="copies",
            amount=cast_to_total_type("amount * CAST(copies AS decimal(15,0))"),
        )
    else:
        invoices = invoices.derive(weight="1")
    small_findings = _summarize_small_invoices(invoices)
    if invoices.sliced is None:
        return small_findings
    large_findings = _merge_slices(
        materialize(_summarize_slices(invoices)), invoices.by
    )
    # Materialize these few rows; otherwise the tasks that sort the small invoices also run the slice and header joins.
    return small_findings.unionByName(materialize(large_findings))


def _validate_rows(
    df: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Validate each row against the preceding rows. Requires `seq`, `company` and `starts_line`."""
    matches_company = "org_id = company.org_id AND segment1 = company.segment1"
    df = derive(
        df,
        company_weight=f"IF({matches_company}, weight, 0)",
        active=f"({matches_company} AND line_type <> 'TAX') IS TRUE",
        matched="po_distribution_id IS NOT NULL",
    )
    df = with_running_aggregates(
        df,
        partition_cols,
        order_cols,
        company_rows=running_sum("company_weight"),
        previous_unmatched=preceding_last(
            f"IF({_UNMATCHED}, struct(conv_po_num), NULL)"
        ),
        previous_matched=preceding_last(f"IF({_MATCHED}, struct(po_header_id), NULL)"),
    )
    po_differs = """IF(matched, po_header_id <> previous_matched.po_header_id,
                              conv_po_num <> previous_unmatched.conv_po_num)"""
    return derive(
        df,
        mismatches_so_far="seq - company_rows",
        po_change=f"(active AND {po_differs}) IS TRUE",
        bucket=f"IF(active, {_BUCKET_NUMBER}, NULL)",
        cost="coalesce(amount, 0) + IF(starts_line, coalesce(discount, 0), 0)",
    )


def _summarize_small_invoices(invoices: OrderedGroups) -> DataFrame:
    """Compute findings for invoices that fit in a single task, using one shuffle and one sort."""
    key_cols, order_cols = invoices.by, invoices.order
    df = with_running_aggregates(
        invoices.whole,
        key_cols,
        order_cols,
        seq=running_sum("weight"),
        previous_line=preceding_last("line_number"),
        company=running_first(_ROW_COMPANY),
    )
    validated_df = _validate_rows(
        derive(df, starts_line=starts_line("line_number", "previous_line")),
        key_cols,
        order_cols,
    )
    return aggregate_by(validated_df, key_cols, company="max(company)", **_FINDING_AGGS)


def _summarize_slices(invoices: OrderedGroups) -> DataFrame:
    """Compute partial findings independently for each slice of the very large invoices.

    The invoice's company is unknown within a slice, so findings are computed for every candidate company
    in it. The slice's first rows depend on earlier slices and are passed through for validation in the merge.
    """
    slice_key = [*invoices.by, SLICE_COLUMN]
    df = with_running_aggregates(
        invoices.sliced,
        slice_key,
        invoices.order,
        seq=running_sum("weight"),
        previous_line=preceding_last("line_number"),
    )
    df = derive(
        df, company=_ROW_COMPANY, starts_line="(line_number <> previous_line) IS TRUE"
    )
    return aggregate_by(
        _validate_rows(df, [*slice_key, "company"], ["seq"]),
        [*slice_key, "company"],
        **_FINDING_AGGS,
        first_seq="min(seq)",
        last_line="max(line_number)",
        first_row="max(struct(line_number, bucket, discount)) FILTER (WHERE seq = weight)",
        first_unmatched=f"min_by(struct(conv_po_num, {_ROW_POSITION} AS place), seq) FILTER (WHERE {_UNMATCHED})",
        first_matched=f"min_by(struct(po_header_id, {_ROW_POSITION} AS place), seq) FILTER (WHERE {_MATCHED})",
    )


def _select_company_reports(
    partial_findings: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return one row per slice with its partial findings for the invoice's actual company, if any."""
    slices = aggregate_by(
        partial_findings,
        [*key_cols, SLICE_COLUMN],
        slice_rows="sum(row_count)",
        last_line="max(last_line)",
        company="min_by(company, first_seq) FILTER (WHERE company IS NOT NULL)",
        **{name: f"max({name})" for name in MAX_LINE_LENGTH_AGGS},
    )
    first_company = f"min_by(company, IF(company IS NULL, NULL, {SLICE_COLUMN})) OVER (PARTITION BY {', '.join(key_cols)})"
    candidates = partial_findings.drop("last_line", *MAX_LINE_LENGTH_AGGS)
    selected_df = derive(slices, company=first_company).join(
        candidates, [*key_cols, SLICE_COLUMN, "company"], "left"
    )
    return derive(selected_df, mismatches="slice_rows - coalesce(row_count, 0)")


def _merge_slices(partial_findings: DataFrame, key_cols: list[str]) -> DataFrame:
    """Validate each slice's first rows against the preceding slices, then merge the partial findings per invoice."""
    slices = with_running_aggregates(
        _select_company_reports(partial_findings, key_cols),
        key_cols,
        [SLICE_COLUMN],
        earlier_rows=preceding_sum("slice_rows"),
        earlier_mismatches=preceding_sum("mismatches"),
        previous_line=preceding_last("last_line"),
        previous_unmatched=preceding_last("last_unmatched"),
        previous_matched=preceding_last("last_matched"),
    )
    slices = derive(
        slices.fillna(0, ["earlier_rows", "earlier_mismatches"]),
        bucket="first_row.bucket",
        first_discount=f"IF({starts_line('first_row.line_number', 'previous_line')}, first_row.discount, NULL)",
        unmatched_seam="IF(first_unmatched.conv_po_num <> previous_unmatched.conv_po_num, first_unmatched.place, NULL)",
        matched_seam="IF(first_matched.po_header_id <> previous_matched.po_header_id, first_matched.place, NULL)",
    )
    absolute_position = """struct(earlier_rows + change.seq AS seq, change.matched,
                      earlier_mismatches + change.mismatches_so_far AS mismatches_so_far)"""
    return aggregate_by(
        derive(slices, change="greatest(last_change, unmatched_seam, matched_seam)"),
        key_cols,
        company="max(company)",
        row_count="sum(slice_rows)",
        mismatches="sum(mismatches)",
        rows_before_mismatch="coalesce(sum(rows_before_mismatch) FILTER (WHERE earlier_mismatches = 0), 0)",
        unmatched_changes="coalesce(sum(unmatched_changes), 0) + count(unmatched_seam)",
        matched_changes="coalesce(sum(matched_changes), 0) + count(matched_seam)",
        last_change=f"max({absolute_position}) FILTER (WHERE change IS NOT NULL)",
        unmapped_rows="coalesce(sum(unmapped_rows), 0)",
        unmapped_before_mismatch="count_if(unmapped_before_mismatch AND earlier_mismatches = 0) > 0",
        **{
            name: f"max_by({name}, {SLICE_COLUMN}) FILTER (WHERE {name} IS NOT NULL)"
            for name in ("last_unmatched", "last_matched", "last_active")
        },
        **{name: f"max({name})" for name in MAX_LINE_LENGTH_AGGS},
        **{
            name: cast_to_total_type(
                f"sum({name} + IF({condition}, coalesce(first_discount, 0), 0))"
            )
            for name, condition in TOTALS.items()
        },
    )
