"""Streaming jobs on the raw vehicle feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.operators.skew import SizedJoinTable
from fleetledger.plans.feed_ingest import QUARANTINE_REASON
from fleetledger.sources.schemas import VEHICLE_FEED
from fleetledger.sources.scratch import materialize
from fleetledger.sources.store import Store
from fleetledger.streaming.sinks import (
    start_append_stream,
    start_deduplicated_stream,
    start_update_stream,
)
from fleetledger.vehicles.feed import parse_all_records, get_movement_records
from fleetledger.vehicles.master import (
    NOT_DELETED,
    VEHICLE_KEY,
    to_master_rows,
    replace_by_key,
)
from fleetledger.vehicles.value_sets import build_change_requests

FEED_QUARANTINE = "vehicle_feed_quarantine"
EMITTED_CHANGES = "emitted_value_changes"
FLEET_MOVEMENTS = "fleet_movements"

CHANGE_COLUMNS = {
    "batch_id": "bigint",
    "vs_value": "string",
    "country": "string",
    "action": "string",
}
MOVEMENT_COLUMNS = {
    "window_start": "date",
    "country": "string",
    **dict.fromkeys(("additions", "removals", "net_change"), "bigint"),
}


def start_vehicle_master(
    store: Store,
    feed: DataFrame,
    job_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts into the master, quarantining invalid records instead of failing their file.

    Streamed rows keep their run's `received_at`, so late records from an older run overwrite nothing and
    a run split across batches is kept whole. Each batch writes only the vehicles it contains.
    Rows are timestamped with `job_time`, defaulting to the batch's processing time.
    """
    master_table = store.table("vehicle_master")
    master_table.replace(
        master_table.read().filter(NOT_DELETED), label="vehicle_master start"
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        records = derive(
            parse_all_records(batch, store.read("feed_runs")), reason=QUARANTINE_REASON
        )
        store.table(FEED_QUARANTINE).append(
            records.filter("reason IS NOT NULL").select(*VEHICLE_FEED, "reason"), label
        )

        valid_records = records.filter("reason IS NULL")
        incoming_rows = materialize(
            to_master_rows(
                valid_records, store.read("lookup_values"), job_time or datetime.now()
            )
        )
        affected_rows = SizedJoinTable(
            incoming_rows.select(*VEHICLE_KEY).distinct()
        ).matching(master_table.read())
        master_table.upsert(
            replace_by_key(materialize(affected_rows), incoming_rows),
            VEHICLE_KEY,
            label,
            nulls_match=False,
        )

    return start_append_stream(store, "vehicle_master", feed, upsert_batch, interval)


def start_value_changes(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that emits each run's add and remove requests once, even with duplicate or late delivery."""
    requests = build_change_requests(
        get_movement_records(feed, store.read("feed_runs"))
    ).select(*CHANGE_COLUMNS)
    changes_table = store.table(EMITTED_CHANGES)
    return start_deduplicated_stream(
        store,
        EMITTED_CHANGES,
        requests,
        requests.columns,
        changes_table.append,
        interval,
    )


def start_fleet_movements(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts additions and removals per country in seven-day windows starting each midnight."""
    windowed_counts = aggregate_by(
        get_movement_records(feed, store.read("feed_runs")),
        ["window(received_at, '7 days', '1 day')", "country"],
        additions="count_if(status_code = 'I')",
        removals="count_if(status_code = 'D')",
    ).selectExpr(
        "date(window.start) AS window_start",
        "country",
        "additions",
        "removals",
        "additions - removals AS net_change",
    )

    def upsert_batch(updated_counts: DataFrame, label: str) -> None:
        store.table(FLEET_MOVEMENTS).upsert(
            updated_counts, ["window_start", "country"], label
        )

    return start_update_stream(
        store, FLEET_MOVEMENTS, windowed_counts, upsert_batch, interval
    )
