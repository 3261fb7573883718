"""Sessionize resend attempts into bursts to identify invoices that are stuck in retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.expressions import all_not_null, derive, aggregate_by
from fleetledger.operators.skew import SizedJoinTable
from fleetledger.sources.schemas import TIME
from fleetledger.sources.store import Store
from fleetledger.streaming.sinks import start_append_stream

BACKLOG_BURSTS = "backlog_bursts"
GAP_MINUTES = 30

BURST_KEY = ["invoice_number", "region"]
BURST_COLUMNS = {
    **dict.fromkeys(BURST_KEY, "string"),
    "started_at": TIME,
    "ended_at": TIME,
    "attempts": "bigint",
    "failures": "bigint",
}


def start_backlog_bursts(
    store: Store, backlog: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that groups each invoice's attempts into bursts, split on gaps over `GAP_MINUTES`.

    Spark's session windows either drop late rows or emit all sessions with every batch. Here each
    micro-batch rewrites only the bursts of its own invoices, and a late attempt can merge two bursts.
    """
    bursts_table = store.table(BACKLOG_BURSTS)

    def upsert_batch(attempts: DataFrame, label: str) -> None:
        batch_keys = SizedJoinTable(attempts.select("invoice_number").distinct())
        bursts_table.upsert(
            merge_bursts(
                batch_keys.matching(bursts_table.read(empty_as=BURST_COLUMNS)), attempts
            ),
            BURST_KEY,
            label,
        )

    valid_attempts = backlog.filter(all_not_null("invoice_number", "creation_date"))
    stream = valid_attempts.select(*BURST_KEY, "creation_date", "load_status")
    return start_append_stream(store, BACKLOG_BURSTS, stream, upsert_batch, interval)


def merge_bursts(existing_bursts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Merge new attempts into the existing bursts and return all bursts of the affected invoices.

    Attempts in the same tumbling window of `GAP_MINUTES` always share a burst, so they are pre-aggregated.
    This bounds each invoice's window partition by its time range rather than its number of attempts.
    """
    bucketed_attempts = aggregate_by(
        attempts,
        [*BURST_KEY, f"window(creation_date, '{GAP_MINUTES} minutes')"],
        started_at="min(creation_date)",
        ended_at="max(creation_date)",
        attempts="count(*)",
        failures="count_if(load_status = 'E')",
    ).drop("window")
    batch_keys = attempts.selectExpr(
        f"struct({', '.join(BURST_KEY)}) AS named"
    ).distinct()
    affected_bursts = existing_bursts.join(
        batch_keys, F.expr(f"named = struct({', '.join(BURST_KEY)})"), "left_semi"
    )

    window_spec = f"PARTITION BY {', '.join(BURST_KEY)} ORDER BY started_at, ended_at"
    previous_end_expr = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans = derive(
        bucketed_attempts.unionByName(affected_bursts),
        after_pause=f"started_at > {previous_end_expr} + INTERVAL {GAP_MINUTES} MINUTES",
    )
    return aggregate_by(
        derive(spans, burst=f"count_if(after_pause) OVER ({window_spec})"),
        [*BURST_KEY, "burst"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        attempts="sum(attempts)",
        failures="sum(failures)",
    ).drop("burst")
