"""Streaming jobs on invoice headers and lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.amounts import TOTAL_TYPE, total
from fleetledger.functions.expressions import all_not_null, aggregate_by
from fleetledger.invoices.backfill import compute_backfill_candidates
from fleetledger.invoices.lines import STAGING_KEY, summarize_lines
from fleetledger.invoices.releases import REPROCESS
from fleetledger.invoices.worksheet import assemble_worksheet
from fleetledger.operators.keys import require_unique_key
from fleetledger.operators.skew import SizedJoinTable, salted_join
from fleetledger.plans.invoice_extract import ExtractPass
from fleetledger.plans.invoice_staging import get_latest_headers
from fleetledger.sources.schemas import LINE_BUSINESS_COLUMNS, STAGING_AUDIT, TIME
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store
from fleetledger.streaming.sinks import start_append_stream, start_deduplicated_stream

LINE_SUMMARY = "line_summary"
BACKFILL_CANDIDATES = "backfill_candidates"
DISTINCT_LINES = "distinct_lines"
LINE_ARRIVALS = "line_arrivals"
WAITING_LINES = "lines_waiting_for_header"
BATCHES_PER_SWEEP = 32

ON_TIME = "line_at BETWEEN header_at - INTERVAL 1 HOUR AND header_at + INTERVAL 6 HOURS"
ARRIVAL_COLUMNS = {
    "invoice_id": "bigint",
    "run_id": "string",
    "header_at": TIME,
    "on_time_rows": "bigint",
    "amount": TOTAL_TYPE,
    "last_line_at": TIME,
    "missing_lines": "boolean",
}
_WAITING_COLUMNS = {
    "invoice_id": "bigint",
    "run_id": "string",
    "line_at": TIME,
    "lines": "bigint",
    "amount": TOTAL_TYPE,
}


def start_invoice_extract(
    store: Store,
    headers: DataFrame,
    job_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that extracts incoming headers against a snapshot of the staged lines taken at startup.

    Lines are validated and aggregated once per table version, not once per batch. Rows are timestamped
    with `job_time`, defaulting to the batch's processing time. Redelivered headers are ignored, even if
    their audit columns differ. If a batch contains several versions of a header, the latest is used.
    """
    lines_table, summary_table, backfill_table = map(
        store.table, ("invoice_lines", LINE_SUMMARY, BACKFILL_CANDIDATES)
    )
    version_label = f"lines {lines_table.version()}"
    if not summary_table.has(version_label):
        require_unique_key("invoice_id", extract_state=store.read("extract_state"))
        backfill_table.replace(
            compute_backfill_candidates(lines_table.read()), version_label
        )
        summary_table.replace(summarize_lines(lines_table.read()), version_label)

    def extract_batch(new_headers: DataFrame, label: str) -> None:
        latest_headers = materialize(get_latest_headers(new_headers))
        # Filter the large tables to this batch's invoices first, to avoid shuffling them when batches are small.
        batch_keys = SizedJoinTable(latest_headers.select("invoice_id"))
        tables = (
            summary_table.read(),
            backfill_table.read(),
            store.read("extract_state"),
        )
        worksheet = assemble_worksheet(
            latest_headers, *map(batch_keys.matching, tables)
        )
        ExtractPass.of_worksheet(
            worksheet, REPROCESS, job_time or datetime.now()
        ).publish(store, label)

    dedup_columns = [name for name in headers.columns if name not in STAGING_AUDIT]
    return start_deduplicated_stream(
        store, "extract_state", headers, dedup_columns, extract_batch, interval
    )


def start_line_dedup(
    store: Store, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates lines within each run. Retries differ only in their audit columns."""
    dedup_columns = [*LINE_BUSINESS_COLUMNS, "run_id"]
    return start_deduplicated_stream(
        store,
        DISTINCT_LINES,
        lines,
        dedup_columns,
        store.table(DISTINCT_LINES).append,
        interval,
    )


def start_header_line_match(
    store: Store, headers: DataFrame, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts and sums the lines staged from one hour before to six hours after each header.

    A stream-stream join would keep every line in state indefinitely, with all lines of an invoice in one
    partition. Instead, matched lines are aggregated into their header's totals and only unmatched lines
    are buffered. These are appended to a pending table and read back when their header first arrives,
    so adding to the buffer does not rewrite it.
    """
    header_events = headers.filter("creation_date IS NOT NULL").selectExpr(
        *STAGING_KEY, "creation_date AS header_at"
    )
    valid_lines = lines.filter(all_not_null(*STAGING_KEY, "creation_date"))
    line_events = valid_lines.selectExpr(
        *STAGING_KEY, "creation_date AS line_at", "amount"
    )
    arrivals_table = store.table(LINE_ARRIVALS)
    pending_table = store.table(WAITING_LINES)

    def match_batch(batch: DataFrame, label: str) -> None:
        batch_keys = SizedJoinTable(batch.select("invoice_id").distinct())
        existing_totals = materialize(
            batch_keys.matching(arrivals_table.read(empty_as=ARRIVAL_COLUMNS))
        )
        new_headers = batch.filter("header_at IS NOT NULL").select(
            *STAGING_KEY, "header_at"
        )
        known_headers = new_headers.union(
            existing_totals.select(*new_headers.columns)
        ).distinct()
        new_lines = aggregate_by(
            batch.filter("line_at IS NOT NULL"),
            [*STAGING_KEY, "line_at"],
            lines="count(*)",
            amount=total("amount"),
        )
        new_header_keys = SizedJoinTable(
            new_headers.join(existing_totals, STAGING_KEY, "left_anti")
            .select(*STAGING_KEY)
            .distinct()
        )
        buffered_lines = new_header_keys.matching(
            pending_table.read(empty_as=_WAITING_COLUMNS)
        )
        joined_lines = materialize(
            SizedJoinTable(known_headers).join(
                new_lines.unionByName(buffered_lines), STAGING_KEY, "left"
            )
        )

        pending_table.append(
            joined_lines.filter("header_at IS NULL").select(*_WAITING_COLUMNS), label
        )
        arrivals_table.upsert(
            _update_line_totals(
                existing_totals, new_headers, joined_lines.filter(ON_TIME)
            ),
            new_headers.columns,
            label,
        )
        if [commit.mode for commit in pending_table.history()[-BATCHES_PER_SWEEP:]] == [
            "append"
        ] * BATCHES_PER_SWEEP:
            matched_keys = arrivals_table.read().select(*STAGING_KEY)
            pending_table.replace(
                salted_join(
                    pending_table.read(), matched_keys, STAGING_KEY, "left_anti"
                )
            )

    events = header_events.unionByName(line_events, allowMissingColumns=True)
    return start_append_stream(store, LINE_ARRIVALS, events, match_batch, interval)


def _update_line_totals(
    existing_totals: DataFrame, new_headers: DataFrame, on_time_lines: DataFrame
) -> DataFrame:
    """Return updated totals for the headers that are new or have new on-time lines."""
    key_columns = new_headers.columns
    increments = on_time_lines.selectExpr(
        *key_columns, "lines AS on_time_rows", "amount", "line_at AS last_line_at"
    )
    changes = increments.unionByName(new_headers, allowMissingColumns=True)
    previous_totals = existing_totals.join(
        changes.select(*key_columns).distinct(), key_columns, "left_semi"
    )
    return aggregate_by(
        changes.unionByName(previous_totals, allowMissingColumns=True),
        key_columns,
        on_time_rows="coalesce(sum(on_time_rows), 0)",
        amount=total("amount"),
        last_line_at="max(last_line_at)",
        missing_lines="max(last_line_at) IS NULL",
    )
