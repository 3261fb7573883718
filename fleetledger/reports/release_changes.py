"""Compare invoice extract results across releases."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive
from fleetledger.invoices.checks import IS_OVERLONG
from fleetledger.invoices.releases import REPROCESS, Release
from fleetledger.invoices.rules import apply_rules
from fleetledger.invoices.selection import is_selected
from fleetledger.invoices.worksheet import build_worksheet, select_rule_inputs
from fleetledger.sources.schemas import BUCKETS
from fleetledger.sources.scratch import materialize

# All extract state columns set by the rules, excluding the encoded amount columns.
RESULT_COLUMNS = (
    *"sent_status inv_status_code payment_flag payment_date error_flag error_desc po_number area_number".split(),
    *BUCKETS,
)


def compare_releases(
    headers: DataFrame,
    lines: DataFrame,
    state: DataFrame,
    other_releases: Sequence[Release],
    job_time: datetime,
    columns: Sequence[str] = RESULT_COLUMNS,
) -> DataFrame:
    """Return one row per invoice and `release` where the resulting state differs from the current release's.

    `current` and `other` are structs of the compared columns, or null if the invoice would be absent from
    that state. `differences` lists the differing columns, or is 'row' if the invoice exists on only one side.
    """
    worksheets: dict[bool, DataFrame] = {}

    def evaluate(release: Release, alias: str) -> DataFrame:
        # Reuse the materialized worksheet across releases that read the same rows.
        if release.knows_runs not in worksheets:
            worksheets[release.knows_runs] = materialize(
                select_rule_inputs(build_worksheet(headers, lines, state, release))
            )
        result_struct = f"struct({', '.join(columns)})"
        flagged = derive(
            worksheets[release.knows_runs],
            processed=f"{is_selected(release)} AND NOT {IS_OVERLONG}",
            as_stored=f"IF(was_stored, {result_struct}, NULL)",
        )
        updated = apply_rules(flagged, release, job_time)
        return updated.selectExpr(
            "invoice_id", f"IF(processed, {result_struct}, as_stored) AS {alias}"
        )

    other_results = [
        derive(evaluate(release, "other"), release=f"'{release.name}'")
        for release in other_releases
    ]
    pairs = evaluate(REPROCESS, "current").join(
        reduce(DataFrame.union, other_results), "invoice_id"
    )
    changed_columns = ", ".join(
        f"IF(current.{column} <=> other.{column}, NULL, '{column}')"
        for column in columns
    )
    differences_expr = f"IF(current IS NULL OR other IS NULL, 'row', concat_ws(',', {changed_columns}))"
    return derive(
        pairs.filter("current IS DISTINCT FROM other"), differences=differences_expr
    )
