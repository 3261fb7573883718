"""Vehicle master transformations: upserts by key, deduplication and retention flags."""

from datetime import datetime

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import (
    all_not_null,
    derive,
    literal,
    nulls_last_key,
    aggregate_by,
)
from fleetledger.operators.ranges import remove_copies
from fleetledger.operators.skew import SizedJoinTable, lookup_join, salted_join
from fleetledger.sources.schemas import TIME, VEHICLE_MASTER, conform_to_schema
from fleetledger.vehicles.feed import IS_MOVEMENT_FILE, PLACEHOLDER_PLATE
from fleetledger.vehicles.organizations import with_organization

# A row with a null key column identifies no vehicle, so it never replaces a row and is never replaced.
VEHICLE_KEY = ["vin", "country"]
HAS_KEY = all_not_null(*VEHICLE_KEY)
NOT_DELETED = "(record_status IS DISTINCT FROM 'X')"
IN_FLEET = f"({NOT_DELETED} AND status_code IS DISTINCT FROM 'D')"

_IS_PLACEHOLDER = f"(license <=> '{PLACEHOLDER_PLATE}')"
_IS_DROPPABLE = f"({_IS_PLACEHOLDER} OR status_code <=> 'D')"


def to_master_rows(
    records: DataFrame, lookup_values: DataFrame, job_time: datetime
) -> DataFrame:
    """Conform the records of listed runs to the master schema, keeping `received_at` to order the runs."""
    with_audit_columns = derive(
        with_organization(records, lookup_values),
        creation_date=literal(job_time),
        last_update_date=literal(job_time),
        created_by="invoked_by",
        last_updated_by="invoked_by",
    )
    return conform_to_schema(
        with_audit_columns, {**VEHICLE_MASTER, "received_at": TIME}
    )


def replace_by_key(master: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Return the master with each run in `incoming_rows` applied as a delete-and-insert by vehicle key.

    Only each vehicle's latest run remains, including its duplicates, so one join applies any number of
    runs. Existing rows without a `received_at` count as older than every run. Rows older than the earliest
    incoming row cannot supersede one, so excluding them keeps the join table about the size of `incoming_rows`.
    """
    existing_rows = master.filter(NOT_DELETED)
    run_order_expr = "struct(received_at, run_id)"
    all_rows = existing_rows.unionByName(incoming_rows, allowMissingColumns=True)
    candidates = incoming_rows.select(*VEHICLE_KEY, "received_at", "run_id")
    if "received_at" in existing_rows.columns:
        min_received_at = incoming_rows.selectExpr("min(received_at)").scalar()
        candidates = candidates.union(
            existing_rows.filter(existing_rows.received_at >= min_received_at).select(
                *candidates.columns
            )
        )
    latest_runs = SizedJoinTable(
        aggregate_by(
            candidates.filter(HAS_KEY), VEHICLE_KEY, latest=f"max({run_order_expr})"
        )
    )
    merged_rows = latest_runs.join(all_rows, VEHICLE_KEY, "left").filter(
        f"latest IS NULL OR latest = {run_order_expr}"
    )
    return merged_rows.selectExpr(*all_rows.columns)


def audit_merge(master: DataFrame, records: DataFrame) -> DataFrame:
    """Count what each listed run would add, replace and delete, along with the resulting master row count."""
    existing_rows = master.filter(NOT_DELETED).select(*VEHICLE_KEY)
    all_rows = existing_rows.unionByName(
        records.select(*VEHICLE_KEY, "received_at", "run_id"), allowMissingColumns=True
    )

    # Existing rows act as an initial run with a null ID. Both windows have at most one row per run in a partition.
    vehicle_run_counts = aggregate_by(
        all_rows, [*VEHICLE_KEY, "received_at", "run_id"], added="count(*)"
    )
    previous_count_expr = "lag(added, 1, 0) OVER (PARTITION BY vin, country ORDER BY received_at NULLS FIRST, run_id)"
    run_stats = aggregate_by(
        derive(vehicle_run_counts, deleted=f"IF({HAS_KEY}, {previous_count_expr}, 0)"),
        ["received_at", "run_id"],
        rows_added="sum(added)",
        keyless_rows=f"sum(IF({HAS_KEY}, 0, added))",
        replaced_keys="count_if(deleted > 0)",
        new_keys=f"count_if({HAS_KEY} AND deleted = 0)",
        rows_deleted="sum(deleted)",
    )
    with_running_total = derive(
        run_stats,
        master_rows="sum(rows_added - rows_deleted) OVER (ORDER BY received_at NULLS FIRST, run_id)",
    )
    return with_running_total.filter("run_id IS NOT NULL").drop("received_at")


def build_duplicate_report(master: DataFrame) -> DataFrame:
    """Report vehicles duplicated within a run, with counts of rows, placeholders, removals and distinct plates."""
    vehicle_run_counts = aggregate_by(
        master,
        ["run_id", *VEHICLE_KEY],
        row_count="count(*)",
        placeholder_rows=f"count_if({_IS_PLACEHOLDER})",
        removal_rows="count_if(status_code = 'D')",
        licenses="count(DISTINCT license)",
    )
    return vehicle_run_counts.filter("row_count > 1")


def find_duplicates_to_drop(master: DataFrame, runs: DataFrame) -> DataFrame:
    """Return at most one row to drop for each vehicle that a movement file in `runs` loaded more than once.

    A registration produces two rows, one with the placeholder plate and one with the real plate, and a
    plate change produces a removal and an addition. A placeholder row is therefore preferred, then a
    removal row. If neither exists, nothing is dropped.
    """
    movement_runs = runs.filter(IS_MOVEMENT_FILE).select("run_id")
    movement_rows = lookup_join(
        master.filter(HAS_KEY), movement_runs, ["run_id"], "left_semi"
    )
    sort_key = nulls_last_key(
        [f"(NOT {_IS_PLACEHOLDER})", "unit", "license", "status_code"]
    )
    candidate_expr = f"struct({sort_key} AS preference, struct({', '.join(master.columns)}) AS whole_row)"
    vehicles = aggregate_by(
        movement_rows,
        ["run_id", *VEHICLE_KEY],
        copies="count(*)",
        surplus=f"min({candidate_expr}) FILTER (WHERE {_IS_DROPPABLE})",
    )
    return vehicles.filter("copies > 1 AND surplus IS NOT NULL").select(
        "surplus.whole_row.*"
    )


def drop_duplicate_rows(master: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove one copy of each row returned by `find_duplicates_to_drop`. Only droppable rows are shuffled."""
    return master.filter(f"NOT {_IS_DROPPABLE}").unionByName(
        remove_copies(master.filter(_IS_DROPPABLE), duplicates)
    )


def flag_retention(master: DataFrame, retention_list: DataFrame) -> DataFrame:
    """Flag rows whose unit and plate are both on the retention list, even in different entries. Never clear a flag."""
    with_matches = flag_retention_matches(
        master, retention_list, ["unit"], "unit_listed"
    )
    with_matches = flag_retention_matches(
        with_matches, retention_list, ["license"], "plate_listed", like=master
    )
    flagged_rows = derive(
        with_matches,
        data_retention_flag="IF(unit_listed AND plate_listed, 'Y', data_retention_flag)",
    )
    return flagged_rows.selectExpr(*master.columns)


def flag_retention_matches(
    master: DataFrame,
    retention_list: DataFrame,
    join_keys: list[str],
    flag_column: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row matches a retention list entry on `join_keys`."""
    entries = retention_list.selectExpr(*join_keys, f"true AS {flag_column}").distinct()
    return salted_join(master, entries, join_keys, "left", like).selectExpr(
        *master.columns, f"{flag_column} IS NOT NULL AS {flag_column}"
    )
