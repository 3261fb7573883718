"""Vehicle history derived from the feed, since the master table retains only the latest run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.operators.ordered import preceding_last, build_ordered_groups
from fleetledger.sources.scratch import materialize
from fleetledger.vehicles.master import HAS_KEY, IN_FLEET, VEHICLE_KEY

FEED_ORDER = ["received_at", "run_id", "record_id"]


def get_run_snapshots(records: DataFrame) -> DataFrame:
    """Return the latest license plate, area and status for each vehicle in each run."""
    latest_details = "max_by(struct(license, area_num, status_code), record_id)"
    return aggregate_by(
        records.filter(HAS_KEY),
        [*VEHICLE_KEY, "received_at", "run_id"],
        details=latest_details,
    )


def build_vehicle_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's details from the output of `get_run_snapshots`."""
    # A vehicle has at most one row per run, so window partitions stay small even for hot keys.
    run_window = "OVER (PARTITION BY vin, country ORDER BY received_at, run_id)"
    flagged = derive(
        snapshots, is_new=f"details IS DISTINCT FROM lag(details) {run_window}"
    )
    versions = aggregate_by(
        derive(flagged, version_no=f"count_if(is_new) {run_window}"),
        [*VEHICLE_KEY, "version_no", "details"],
        valid_from="min(received_at)",
        runs="count(*)",
    )
    valid_to = "lead(valid_from) OVER (PARTITION BY vin, country ORDER BY version_no) AS valid_to"
    return versions.selectExpr(
        *VEHICLE_KEY, "version_no", "details.*", "valid_from", valid_to, "runs"
    )


def find_mileage_rollbacks(records: DataFrame) -> DataFrame:
    """Return records whose mileage is below the previous reading for the same VIN, across all countries."""
    valid_records = records.filter(r"vin IS NOT NULL AND mileage RLIKE r'\A[0-9]+\z'")
    readings = valid_records.selectExpr(
        "vin", *FEED_ORDER, "try_cast(mileage AS bigint) AS mileage"
    )
    readings_by_vin = build_ordered_groups(readings, ["vin"], FEED_ORDER)
    with_previous = readings_by_vin.scan(
        previous=preceding_last("struct(record_id, mileage, received_at)")
    ).rows()
    return with_previous.filter("mileage < previous.mileage").selectExpr(
        "record_id",
        "vin",
        "mileage",
        "previous.record_id AS previous_record_id",
        "previous.mileage AS previous_mileage",
        "datediff(date(received_at), date(previous.received_at)) AS days_between",
    )


def compute_daily_fleet_size(master: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute end-of-day fleet size, entries and exits per country for every day in the movements' date range."""
    changes = materialize(_compute_daily_changes(master, movements))
    calendar = changes.selectExpr("sequence(min(fleet_day), max(fleet_day))").scalar()
    date_spine = changes.select("country").distinct().withColumn("days", calendar)
    date_spine = date_spine.select("country", F.explode("days").alias("fleet_day"))

    daily_totals = aggregate_by(
        changes.unionByName(date_spine, allowMissingColumns=True),
        ["country", "fleet_day"],
        entered="coalesce(sum(entered), 0)",
        exited="coalesce(sum(exited), 0)",
    )
    size = "sum(entered - exited) OVER (PARTITION BY country ORDER BY fleet_day NULLS FIRST) AS fleet_size"
    return daily_totals.selectExpr(
        "country", "fleet_day", size, "entered", "exited"
    ).filter("fleet_day IS NOT NULL")


def _compute_daily_changes(master: DataFrame, movements: DataFrame) -> DataFrame:
    """Count entries and exits per country and day. The initial fleet enters on a null date, which sorts first."""
    baseline = master.filter(IN_FLEET).selectExpr(*VEHICLE_KEY, "true AS present")
    updates = movements.selectExpr(
        *VEHICLE_KEY, *FEED_ORDER, "status_code = 'I' AS present"
    )
    events = derive(
        updates.unionByName(baseline, allowMissingColumns=True).filter(HAS_KEY),
        fleet_day="date(received_at)",
    )

    # Keep one row per vehicle and day, so each window partition is bounded by the number of days.
    end_of_day = aggregate_by(
        events,
        [*VEHICLE_KEY, "fleet_day"],
        present=f"max_by(present, ({', '.join(FEED_ORDER)}))",
    )
    was_present = "lag(present, 1, false) OVER (PARTITION BY vin, country ORDER BY fleet_day NULLS FIRST)"
    return aggregate_by(
        derive(end_of_day, was_present=was_present),
        ["country", "fleet_day"],
        entered="count_if(present AND NOT was_present)",
        exited="count_if(was_present AND NOT present)",
    )
