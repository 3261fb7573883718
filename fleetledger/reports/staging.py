"""Completeness and reconciliation reports for invoice staging."""

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import cast_to_total_type, total
from fleetledger.functions.expressions import all_not_null, derive, aggregate_by
from fleetledger.invoices.lines import STAGING_KEY, deduplicate_lines
from fleetledger.operators.skew import salted_join
from fleetledger.sources.schemas import LINE_BUSINESS_COLUMNS


def reconcile_amounts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each header's amount and tax against the deduplicated lines of its current run.

    A line's discount is repeated on each of its rows, so the minimum is counted once per line.
    """
    line_totals = aggregate_by(
        derive(deduplicate_lines(lines), is_tax="line_type <=> 'TAX'"),
        [*STAGING_KEY, "line_number"],
        cost=total("amount", "NOT is_tax"),
        tax=total("amount", "is_tax"),
        discount="coalesce(min(discount) FILTER (WHERE NOT is_tax), 0)",
    )
    run_totals = aggregate_by(
        line_totals,
        STAGING_KEY,
        line_total=total("cost + discount"),
        tax_total=total("tax"),
    )
    invoices = derive(
        headers.join(run_totals, STAGING_KEY, "left"),
        has_lines="line_total IS NOT NULL",
        line_total="coalesce(line_total, 0)",
        tax_total="coalesce(tax_total, 0)",
    )
    differences = derive(
        invoices,
        amount_gap=cast_to_total_type("dealer_invoice_amt - line_total"),
        tax_gap=cast_to_total_type("coalesce(service_vehicle_tax_amt, 0) - tax_total"),
    )
    finding = """CASE WHEN NOT has_lines THEN 'no_lines'
                      WHEN amount_gap IS NULL THEN 'no_amount'
                      WHEN amount_gap = 0 AND tax_gap = 0 THEN 'balanced'
                      ELSE 'unbalanced' END AS finding"""
    return differences.selectExpr(
        "invoice_id", "line_total", "tax_total", "amount_gap", "tax_gap", finding
    )


def audit_staging(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each invoice's staged rows by category: current, duplicate of a current row, or other."""
    distinct_lines = aggregate_by(
        lines, [*LINE_BUSINESS_COLUMNS, "run_id"], copies="count(*)"
    )
    run_counts = aggregate_by(
        distinct_lines, STAGING_KEY, staged="sum(copies)", different="count(*)"
    )
    joined = run_counts.join(
        headers.selectExpr(*STAGING_KEY, "true AS is_current"), STAGING_KEY, "full"
    )
    return aggregate_by(
        joined,
        ["invoice_id"],
        staged_rows="coalesce(sum(staged), 0)",
        current_rows="coalesce(sum(different) FILTER (WHERE is_current), 0)",
        repeated_rows="coalesce(sum(staged - different) FILTER (WHERE is_current), 0)",
        other_rows="coalesce(sum(staged) FILTER (WHERE is_current IS NULL), 0)",
        finding="""CASE WHEN count(is_current) = 0 THEN 'no_header'
                        WHEN count(staged) = 0 THEN 'no_lines'
                        WHEN count(is_current, staged) = 0 THEN 'stale_only'
                        ELSE 'ok' END""",
    )


def diff_restaged_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff the lines of the current and previous runs for each invoice staged more than once.

    The runs are compared as sets, so an updated row counts as one removal and one addition.
    """
    staged_lines = lines.filter(all_not_null(*STAGING_KEY))
    runs = aggregate_by(staged_lines, STAGING_KEY, staged_at="max(creation_date)")
    flagged_runs = runs.join(
        headers.selectExpr(*STAGING_KEY, "true AS is_current"), STAGING_KEY, "left"
    )
    restaged = aggregate_by(
        flagged_runs,
        ["invoice_id"],
        current_run="max(run_id) FILTER (WHERE is_current)",
        previous_run="max_by(run_id, (staged_at, run_id)) FILTER (WHERE is_current IS NULL)",
    ).filter(all_not_null("current_run", "previous_run"))

    compared_runs = derive(restaged, run_id="explode(array(current_run, previous_run))")
    line_presence = aggregate_by(
        salted_join(staged_lines, compared_runs, STAGING_KEY),
        [*LINE_BUSINESS_COLUMNS, "previous_run"],
        is_now="bool_or(run_id = current_run)",
        was_before="bool_or(run_id = previous_run)",
    )
    return aggregate_by(
        line_presence,
        ["invoice_id", "previous_run"],
        kept_rows="count_if(is_now AND was_before)",
        added_rows="count_if(NOT was_before)",
        removed_rows="count_if(NOT is_now)",
        amount_change=total("IF(is_now, amount, -amount)", "is_now <> was_before"),
    )
