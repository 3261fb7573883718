"""Maintain invoice statuses from late and out-of-order payment updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.expressions import derive, null_safe_isin, aggregate_by
from fleetledger.invoices.releases import REPROCESS, next_status_expr
from fleetledger.operators.skew import SizedJoinTable
from fleetledger.sources.schemas import TIME
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store
from fleetledger.streaming.sinks import start_deduplicated_stream

PAYMENT_STATUS = "payment_status"

STATUS_COLUMNS = {
    "invoice_id": "bigint",
    "sent_status": "string",
    "updates": "bigint",
    "moves": "bigint",
    "paid_at": TIME,
    "payment_date": "string",
    "deciding": f"array<struct<staged_at:{TIME},payment:string,check_date:string>>",
}

# The longest transition path is Error -> Sent -> Paid, and a status that ignores a flag never leads to one that
# reacts to it. So regardless of later arrivals, only the earliest two updates per flag can change the status.
_DECISIVE_UPDATES_PER_FLAG = 2
_PAYMENT_FLAGS = sorted(
    {payment for transition in REPROCESS.moves for payment in transition.payments}
)


def start_payment_status(
    store: Store, updates: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that derives each invoice's status from its deduplicated updates in event-time order.

    The table also stores the few updates that can affect the status, so a late update can correct
    it without rereading the invoice's history.
    """
    valid_updates = updates.filter("staged_at IS NOT NULL").select(
        "invoice_id", "staged_at", "payment", "check_date"
    )
    status_table = store.table(PAYMENT_STATUS)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        new_updates = materialize(batch)
        batch_keys = SizedJoinTable(new_updates.select("invoice_id").distinct())
        existing_statuses, extract_state = map(
            batch_keys.matching,
            (status_table.read(empty_as=STATUS_COLUMNS), store.read("extract_state")),
        )
        status_table.upsert(
            apply_updates(existing_statuses, new_updates, extract_state),
            ["invoice_id"],
            label,
        )

    return start_deduplicated_stream(
        store,
        PAYMENT_STATUS,
        valid_updates,
        valid_updates.columns,
        upsert_batch,
        interval,
    )


def apply_updates(
    existing_statuses: DataFrame, new_updates: DataFrame, extract_state: DataFrame
) -> DataFrame:
    """Return updated status rows for the invoices in `new_updates`, which must exclude previously seen updates."""
    update_counts = aggregate_by(new_updates, ["invoice_id"], fresh_updates="count(*)")
    invoices = update_counts.join(
        existing_statuses.select("invoice_id", "updates", "deciding"),
        "invoice_id",
        "left",
    )

    flagged_updates = new_updates.filter(null_safe_isin("payment", _PAYMENT_FLAGS))
    candidates = flagged_updates.unionByName(
        invoices.selectExpr("invoice_id", "inline(deciding)")
    )
    # Spark applies the row_number limit before the shuffle, so an invoice with many updates does not cause skew.
    row_number_expr = "row_number() OVER (PARTITION BY invoice_id, payment ORDER BY staged_at, check_date NULLS FIRST)"
    earliest_updates = derive(candidates, place=row_number_expr).filter(
        f"place <= {_DECISIVE_UPDATES_PER_FLAG}"
    )
    sorted_updates_expr = (
        "sort_array(collect_list(struct(staged_at, payment, check_date)))"
    )
    retained_updates = aggregate_by(
        earliest_updates, ["invoice_id"], deciding=sorted_updates_expr
    )

    replay_inputs = invoices.drop("deciding").join(
        retained_updates, "invoice_id", "left"
    )
    replay_inputs = replay_inputs.join(
        extract_state.selectExpr("invoice_id", "sent_status AS start_status"),
        "invoice_id",
        "left",
    )
    return derive(replay_inputs, result=_replay_status_expr()).selectExpr(
        "invoice_id",
        "result.status AS sent_status",
        "fresh_updates + coalesce(updates, 0) AS updates",
        "result.moves AS moves",
        "IF(result.status = 'Paid', result.moved_at, NULL) AS paid_at",
        "IF(result.status = 'Paid', result.check_date, NULL) AS payment_date",
        "deciding",
    )


def _replay_status_expr() -> str:
    """Build a SQL expression that applies the `deciding` updates, in order, to the initial status."""
    transition_expr = next_status_expr(REPROCESS.moves, "so_far.status", "step.payment")
    return f"""aggregate(
        coalesce(deciding, array()),
        (start_status AS status, 0L AS moves, CAST(NULL AS {TIME}) AS moved_at, string(NULL) AS check_date),
        (so_far, step) -> IF(
            {transition_expr} IS NULL,
            so_far,
            ({transition_expr} AS status, so_far.moves + 1 AS moves,
             step.staged_at AS moved_at, step.check_date AS check_date)))"""
