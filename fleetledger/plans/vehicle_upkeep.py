"""Maintenance jobs that accompany a vehicle load. Jobs given a `label` are idempotent for that label."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from fleetledger.plans.vehicle_load import filter_by_runs
from fleetledger.sources.store import Store
from fleetledger.vehicles import master, value_sets
from fleetledger.vehicles.feed import parse_listed_records
from fleetledger.vehicles.timeline import get_run_snapshots, build_vehicle_history

DROPPED_DUPLICATES = "dropped_duplicates"
VALUE_BATCHES = "value_batches"
VALUE_SET = "value_set"
RUN_SNAPSHOTS = "vehicle_run_reports"
VEHICLE_HISTORY = "vehicle_history"


def drop_duplicates_for_runs(store: Store, feed_runs: DataFrame, label: str) -> None:
    """Archive and drop one duplicate row per vehicle that a movement file in `feed_runs` loaded twice."""
    vehicles = store.table("vehicle_master")
    dropped = store.table(DROPPED_DUPLICATES)
    dropped.append(master.find_duplicates_to_drop(vehicles.read(), feed_runs), label)
    vehicles.replace(
        master.drop_duplicate_rows(vehicles.read(), dropped.written_by(label)), label
    )


def drop_duplicates(store: Store, run_ids: Sequence[int] | None = None) -> None:
    """Deduplicate the given runs (default: all). For vehicles loaded three or more times, each call drops one row."""
    drop_duplicates_for_runs(
        store,
        filter_by_runs(store.read("feed_runs"), run_ids),
        f"duplicates {uuid4().hex}",
    )


def apply_retention_list(store: Store, label: str | None = None) -> None:
    """Flag the vehicles on the retention list, and clear the list only after the updated master is published."""
    vehicles = store.table("vehicle_master")
    retention_list = store.table("retention_list")
    vehicles.replace(
        master.flag_retention(vehicles.read(), retention_list.read()), label
    )
    retention_list.replace(retention_list.read().filter("false"), label)


def publish_batches(
    store: Store, changes: DataFrame, batch_size: int, label: str | None = None
) -> None:
    """Assign batch numbers to the changes and upsert them, replacing any earlier batches for the same runs."""
    store.table(VALUE_BATCHES).upsert(
        value_sets.assign_batch_numbers(changes, batch_size), ["batch_id"], label
    )


def batch_value_changes(
    store: Store,
    run_ids: Sequence[int] | None = None,
    batch_size: int = value_sets.BATCH_SIZE,
) -> None:
    """Split the queued changes for the given runs (default: all) into batches for the ledger's loader."""
    publish_batches(
        store,
        filter_by_runs(store.read("value_changes"), run_ids, "batch_id"),
        batch_size,
    )


def refresh_value_set(store: Store) -> None:
    """Upsert the value set from the queue. Removals are soft deletes because postings still reference the values."""
    store.table(VALUE_SET).upsert(
        value_sets.apply_changes(store.read("value_changes")), value_sets.VALUE_KEY
    )


def record_history(store: Store) -> None:
    """Add the pending feed to the vehicle history. Must run before the load consumes the feed.

    Every run's snapshot is retained, so late-arriving files are still ordered correctly in the history.
    """
    records = parse_listed_records(store.read("vehicle_feed"), store.read("feed_runs"))
    store.table(RUN_SNAPSHOTS).upsert(get_run_snapshots(records), ["run_id"])
    store.table(VEHICLE_HISTORY).replace(
        build_vehicle_history(store.read(RUN_SNAPSHOTS))
    )
