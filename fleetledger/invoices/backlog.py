"""Batching and resolution of invoice resend requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import (
    all_not_null,
    batch_number_expr,
    derive,
    null_safe_isin,
    aggregate_by,
)
from fleetledger.operators.ordered import build_ordered_groups, running_sum
from fleetledger.operators.ranges import explode_range

REQUEST_KEY = ["invoice_number", "vin", "region"]
# Source system limits: requests per call and characters per parameter.
LIST_SIZE = 200
LIST_WIDTH = 4000

_LIST_COLUMNS = {
    "invoice_list": "invoice_number",
    "vin_list": "vin",
    "region_list": "region",
}


def build_region_lists(
    backlog: DataFrame, run_ids: Sequence[str] | None = None, size: int = LIST_SIZE
) -> DataFrame:
    """Split the backlog for `run_ids` (default: all) into batches and list each batch's distinct values.

    Lists are never truncated; `too_long` flags batches that the source system would reject.
    """
    df = backlog.filter("run_id IS NOT NULL")
    if run_ids is not None:
        df = df.filter(null_safe_isin("run_id", run_ids))
    run_groups = build_ordered_groups(df, ["run_id"], REQUEST_KEY, count_copies=True)
    requests = run_groups.scan(last_number=running_sum("copies")).rows()
    ranges = requests.selectExpr(
        "run_id",
        *REQUEST_KEY,
        "last_number - copies + 1 AS first_number",
        "last_number",
    )

    # Duplicates of a request have consecutive row numbers and may span multiple batches.
    exploded_df = explode_range(
        ranges,
        batch_number_expr("first_number", size),
        batch_number_expr("last_number", size),
        "batch_no",
    )
    batches = aggregate_by(
        exploded_df,
        ["run_id", "batch_no"],
        entries=f"least(max(last_number), batch_no * {size}) - (batch_no - 1) * {size}",
        **{
            name: f"nullif(array_join(sort_array(collect_set({column})), ','), '')"
            for name, column in _LIST_COLUMNS.items()
        },
    )
    max_length = f"greatest({', '.join(f'length({name})' for name in _LIST_COLUMNS)})"
    return derive(batches, too_long=f"({max_length} > {LIST_WIDTH}) IS TRUE")


def resolve_requests(
    backlog: DataFrame, headers: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each distinct request, resolved to a staged invoice if exactly one matches.

    VIN matching is null-safe because an invoice may have no VIN; invoice number and region are required.
    """
    header_keys = headers.filter(all_not_null("invoice_number", "region")).select(
        *REQUEST_KEY, "invoice_id"
    )
    invoices = header_keys.join(
        state.select("invoice_id", "sent_status"), "invoice_id", "left"
    )
    attempts = backlog.selectExpr(*REQUEST_KEY, "creation_date")
    requests = aggregate_by(
        attempts.unionByName(invoices, allowMissingColumns=True),
        REQUEST_KEY,
        attempts="count_if(invoice_id IS NULL)",
        last_attempt="max(creation_date)",
        matches="count(invoice_id)",
        resolution="CASE count(invoice_id) WHEN 0 THEN 'not_staged' WHEN 1 THEN 'found' ELSE 'ambiguous' END",
        invoice_id="CASE count(invoice_id) WHEN 1 THEN max(invoice_id) END",
        sent_status="CASE count(invoice_id) WHEN 1 THEN max(sent_status) END",
    )
    return requests.filter("attempts > 0")
