"""The ledger's value set (its list of valid vehicles) and the change queue that maintains it."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import (
    all_not_null,
    batch_number_expr,
    derive,
    literal,
    aggregate_by,
)
from fleetledger.functions.text import null_safe_concat
from fleetledger.operators.ordered import build_ordered_groups, running_sum
from fleetledger.operators.skew import salted_join
from fleetledger.sources.schemas import VALUE_CHANGES, conform_to_schema
from fleetledger.vehicles.feed import IS_MOVEMENT_FILE
from fleetledger.vehicles.master import IN_FLEET

BATCH_SIZE = 100
VALUE_KEY = ["country", "vs_value"]
# The vehicle identifier used by the ledger.
LEDGER_VALUE = null_safe_concat("vin", "'-'", "license")


def build_change_requests(records: DataFrame) -> DataFrame:
    """Build one new change request per movement file record, using its status code as the action."""
    return records.filter(IS_MOVEMENT_FILE).selectExpr(
        "record_id",
        "run_id AS batch_id",
        f"{LEDGER_VALUE} AS vs_value",
        "country",
        "status_code AS action",
        "'N' AS status",
        "invoked_by AS created_by",
    )


def build_queued_changes(records: DataFrame, job_time: datetime) -> DataFrame:
    """Build change requests, add audit columns and conform them to the queue schema."""
    now = literal(job_time)
    requests = derive(
        build_change_requests(records),
        creation_date=now,
        last_update_date=now,
        last_updated_by="created_by",
    )
    return conform_to_schema(requests, VALUE_CHANGES)


def assign_batch_numbers(changes: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add `batch_no`, batching each run's additions and removals separately in value order.

    Rows with the same value share the batch of the first one, so the ledger never receives a value in
    two batches. `batch_no` is null if the run or value is null, or the action is not 'I' or 'D'.
    """
    join_keys = ["batch_id", "action", "vs_value"]
    first_row_batch = batch_number_expr("last_number - copies + 1", batch_size)
    valid_changes = changes.filter(
        f"action IN ('I', 'D') AND {all_not_null(*join_keys)}"
    )
    groups = build_ordered_groups(
        valid_changes, ["batch_id", "action"], ["vs_value"], count_copies=True
    )
    numbered_values = groups.scan(last_number=running_sum("copies")).rows()
    batches = numbered_values.selectExpr(*join_keys, f"{first_row_batch} AS batch_no")
    return salted_join(changes, batches, join_keys, "left").selectExpr(
        *changes.columns, "batch_no"
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Build the value set from the queue. A value is enabled if its latest non-failed change is an addition."""
    valid = changes.filter(
        f"{all_not_null(*VALUE_KEY)} AND action IN ('I', 'D') AND status IS DISTINCT FROM 'E'"
    )
    deduped = valid.selectExpr(
        *VALUE_KEY, "creation_date", "batch_id", "action = 'I' AS adds"
    ).distinct()
    values = aggregate_by(
        deduped,
        VALUE_KEY,
        changes="count(*)",
        latest="max(struct(creation_date, batch_id, adds))",
    )
    return values.selectExpr(
        *VALUE_KEY,
        "latest.adds AS enabled",
        "changes",
        "latest.batch_id AS last_batch_id",
        "latest.creation_date AS changed_at",
    )


def reconcile_value_set(value_set: DataFrame, master: DataFrame) -> DataFrame:
    """Return the additions and removals needed to sync the value set with the vehicles in the fleet."""
    fleet = master.filter(f"country IS NOT NULL AND {IN_FLEET}")
    expected = fleet.selectExpr("country", f"{LEDGER_VALUE} AS vs_value").distinct()
    joined = derive(expected, in_fleet="true").join(value_set, VALUE_KEY, "full")
    mismatched = joined.filter("coalesce(in_fleet, false) <> coalesce(enabled, false)")
    return mismatched.selectExpr(
        *VALUE_KEY,
        "IF(in_fleet, 'I', 'D') AS action",
        "enabled <=> false AS was_disabled",
    )
