"""Process paginated extract calls by region and run, and log the outcome of each call."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import (
    all_not_null,
    batch_number_expr,
    derive,
    literal,
    null_safe_isin,
    aggregate_by,
)
from fleetledger.invoices.lines import STAGING_KEY
from fleetledger.invoices.releases import REPROCESS
from fleetledger.invoices.selection import PAGE_SIZE
from fleetledger.operators.ordered import build_ordered_groups, running_row_number
from fleetledger.plans.invoice_extract import ExtractPass
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store

CALL_LOG = "extract_call_log"
PENDING_LOG = "extract_call_log_pending"

_COUNTED_STATUSES = {
    "sent": "Sent",
    "paid": "Paid",
    "errors": "Error",
    "manual": "Manual",
}


class Call(NamedTuple):
    """A request for one page of the invoices staged for a region and run, ordered by ascending invoice id."""

    region: str
    run_id: str
    page_offset: int = 0


def process_extract_calls(
    store: Store,
    job_time: datetime,
    page_size: int = PAGE_SIZE,
    calls: Sequence[Call] | None = None,
) -> None:
    """Extract the requested pages (all by default) in one pass, then append one row per call to the call log.

    Invoices are independent, so this is equivalent to processing the calls sequentially. Calls
    already logged for this job time are skipped.
    """
    _log_if_published(store)
    label = f"calls {job_time.isoformat()} {page_size} {'all' if calls is None else sorted(map(tuple, calls))}"
    if store.table("extract_state").has(label):
        return

    lines = store.read("invoice_lines")
    call_log = store.table(CALL_LOG)
    pages = _paginate_invoices(store.read("invoice_headers"), page_size, calls)
    if calls is not None:
        lines = lines.filter(lines.run_id.isin([call.run_id for call in calls]))
    is_resumed = any(
        write.label.startswith(f"calls {job_time.isoformat()} ")
        for write in call_log.history()
    )
    if is_resumed:
        pages = pages.join(
            call_log.read().filter(f"served_at = {literal(job_time)}"),
            list(Call._fields),
            "left_anti",
        )
    pages = materialize(pages)

    work_list = pages if is_resumed or calls is not None else None
    extract_pass = ExtractPass.of_store(store, REPROCESS, job_time, work_list=work_list)
    store.table(PENDING_LOG).replace(
        derive(
            _build_call_log(pages, lines, extract_pass), served_at=literal(job_time)
        ),
        label,
    )
    extract_pass.publish(store, label)
    _log_if_published(store)


def _log_if_published(store: Store) -> None:
    pending_log = store.table(PENDING_LOG)
    published, logged = (
        {write.label for write in store.table(name).history()}
        for name in ("extract_state", CALL_LOG)
    )
    for write in pending_log.history():
        if write.label in published - logged:
            store.table(CALL_LOG).append(
                pending_log.written_by(write.label), write.label
            )


def _paginate_invoices(
    headers: DataFrame, page_size: int, calls: Sequence[Call] | None
) -> DataFrame:
    """Return the requested invoices, each with the region, run id and page offset of its call."""
    staged = headers.filter(all_not_null("region", "run_id")).select(
        "invoice_id", "region", "run_id"
    )
    if calls is not None:
        regions = [call.region for call in calls]
        run_ids = [call.run_id for call in calls]
        staged = staged.filter(
            staged.region.isin(regions) & staged.run_id.isin(run_ids)
        )
    numbered = (
        build_ordered_groups(staged, ["region", "run_id"], ["invoice_id"])
        .scan(row_no=running_row_number())
        .rows()
    )
    pages = derive(
        numbered,
        page_offset=f"({batch_number_expr('row_no', page_size)} - 1) * {page_size}",
    ).drop("row_no")
    if calls is None:
        return pages
    requested_pages = headers.sparkSession.createDataFrame(
        calls, "region string, run_id string, page_offset bigint"
    )
    return pages.join(requested_pages, list(Call._fields), "left_semi")


def _build_call_log(
    pages: DataFrame, lines: DataFrame, extract_pass: ExtractPass
) -> DataFrame:
    results = extract_pass.advanced().select("invoice_id", "was_stored", "sent_status")
    with_line_counts = pages.join(
        aggregate_by(lines, STAGING_KEY, line_rows="count(*)"), STAGING_KEY, "left"
    )
    return aggregate_by(
        with_line_counts.join(results, "invoice_id", "left"),
        Call._fields,
        invoices="count(*)",
        line_rows="coalesce(sum(line_rows), 0)",
        rejected="count_if(was_stored IS NULL)",
        inserted="count_if(NOT was_stored)",
        **{
            name: f"count_if(sent_status = '{status}')"
            for name, status in _COUNTED_STATUSES.items()
        },
        pending=f"count_if(was_stored IS NOT NULL AND NOT {null_safe_isin('sent_status', _COUNTED_STATUSES.values())})",
    )
