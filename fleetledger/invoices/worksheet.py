"""Build the worksheet: one denormalized row per staged invoice with all inputs to the extract rules.

It contains the header columns, prefixed with `header_`; the header and line validation results; the
backfill candidates; and the unprefixed state columns, plus `was_stored`. All joins happen
here, so the downstream rules are plain projections.
"""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.invoices.backfill import BACKFILL_INPUTS, compute_backfill_candidates
from fleetledger.invoices.checks import LINE_WIDTHS, MAX_LINE_LENGTH_AGGS, check_headers
from fleetledger.invoices.lines import STAGING_KEY, summarize_lines, with_line_summary
from fleetledger.invoices.releases import REPROCESS, Release
from fleetledger.operators.skew import SizedJoinTable
from fleetledger.sources.schemas import INVOICE_HEADERS, LINE_BUSINESS_COLUMNS
from fleetledger.sources.scratch import materialize

EXTRACT_INPUTS = ("invoice_headers", "invoice_lines", "extract_state")
# Maximum number of run ids to push down as a scan filter. Above this, only the join filters by run.
MAX_PUSHED_RUNS = 1_000

# No rule reads these columns, so they are dropped before the joins.
_UNUSED_HEADER_COLUMNS = """wfapproval_status attribute1 attribute2 attribute3 attribute4 attribute5
                            creation_date created_by last_update_date last_updated_by last_update_login""".split()
# Intermediate validation columns. The rules read only the error message, PO and area derived from them.
_RAW_FINDINGS = """company mismatches rows_before_mismatch unmatched_changes matched_changes last_change
                   unmapped_rows unmapped_before_mismatch last_unmatched last_matched last_active""".split()


def with_state(headers: DataFrame, state: DataFrame) -> DataFrame:
    """Left-join headers to their stored state. Header columns are prefixed; extra columns pass through unchanged."""
    header_columns = set(INVOICE_HEADERS) - {"invoice_id"}
    prefixed = headers.toDF(
        *(
            f"header_{name}" if name in header_columns else name
            for name in headers.columns
        )
    )
    invoices = prefixed.join(derive(state, was_stored="true"), "invoice_id", "left")
    return derive(invoices, was_stored="was_stored IS NOT NULL")


def assemble_worksheet(
    headers: DataFrame, summary: DataFrame, backfill: DataFrame, state: DataFrame
) -> DataFrame:
    """Assemble the worksheet from a precomputed line summary and backfill candidates."""
    # For large tables, all three joins reuse this shuffle; for small ones, it parallelizes the rules across all cores.
    staged = headers.drop(*_UNUSED_HEADER_COLUMNS).repartition("invoice_id")
    checked = with_line_summary(check_headers(staged), summary, shuffle_by_invoice=True)
    return with_state(checked.join(backfill, "invoice_id", "left"), state)


def select_rule_inputs(worksheet: DataFrame) -> DataFrame:
    """Select the columns to materialize for the rules. Spark cannot prune joins that feed a materialized column."""
    return worksheet.drop(*_RAW_FINDINGS)


def build_worksheet(
    headers: DataFrame, lines: DataFrame, state: DataFrame, release: Release = REPROCESS
) -> DataFrame:
    """Build the worksheet for all headers, summarizing their line rows according to the release."""
    summary = summarize_lines(lines, all_staged=not release.knows_runs)
    return assemble_worksheet(
        headers, summary, compute_backfill_candidates(lines), state
    )


def build_partial_worksheet(
    selected_keys: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    state: DataFrame,
    release: Release = REPROCESS,
) -> DataFrame:
    """Build the worksheet for the (`invoice_id`, `run_id`) pairs in `selected_keys`. Scans the staged lines twice."""
    keys = SizedJoinTable(selected_keys)
    current_lines, backfill_lines = _filter_lines_by_keys(keys, lines, release)
    summary = summarize_lines(
        materialize(current_lines), all_staged=not release.knows_runs
    )
    headers, state = (keys.matching(df, ["invoice_id"]) for df in (headers, state))
    return assemble_worksheet(
        headers, summary, compute_backfill_candidates(backfill_lines), state
    )


def _filter_lines_by_keys(
    keys: SizedJoinTable, lines: DataFrame, release: Release
) -> tuple[DataFrame, DataFrame]:
    """Return the line rows to validate for the given invoices, and their backfill input columns across all runs.

    The run ids and invoice id range are pushed down as scan filters, so most files are skipped.
    """
    current_lines = lines.select(*LINE_BUSINESS_COLUMNS, "run_id")
    join_key = ["invoice_id"]
    if release.knows_runs:
        join_key = STAGING_KEY
        run_ids = [
            run_id
            for (run_id,) in keys.rows.select("run_id")
            .distinct()
            .take(MAX_PUSHED_RUNS + 1)
        ]
        if len(run_ids) <= MAX_PUSHED_RUNS:
            current_lines = current_lines.filter(current_lines.run_id.isin(run_ids))
    return keys.matching(current_lines, join_key), keys.matching(
        lines.select(*BACKFILL_INPUTS), ["invoice_id"]
    )


def build_width_worksheet(
    headers: DataFrame, lines: DataFrame, state: DataFrame
) -> DataFrame:
    """Build a minimal worksheet for column width validation. Only the few rows with overlong values are shuffled."""
    overlong_rows = lines.filter(
        " OR ".join(f"length({name}) > {width}" for name, width in LINE_WIDTHS.items())
    )
    max_lengths = aggregate_by(overlong_rows, STAGING_KEY, **MAX_LINE_LENGTH_AGGS)
    return with_state(headers.join(max_lengths, STAGING_KEY, "left"), state)
