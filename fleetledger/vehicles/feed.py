"""Parse the fixed-width vehicle feed, join it to run metadata and identify which records can be loaded."""

from pyspark.sql import DataFrame

from fleetledger.functions.dates import parse_compact_date
from fleetledger.functions.expressions import derive
from fleetledger.functions.text import extract_fixed_width_field
from fleetledger.operators.skew import lookup_join

# Record layout: each field's 1-based start position and length in characters. Position 114 is unused.
LAYOUT = {
    "country": (1, 2),
    "unit": (3, 10),
    "license": (13, 10),
    "vin": (23, 18),
    "model_yr": (41, 2),
    "veh_desc": (43, 5),
    "model": (48, 20),
    "mileage": (68, 7),
    "cv_indicator": (75, 1),
    "area_num": (76, 5),
    "type_code": (81, 1),
    "safety_recall": (82, 10),
    "delivery_date": (92, 8),
    "mdl_code": (100, 4),
    "rte_cls": (104, 3),
    "engine_size": (107, 6),
    "status_code": (113, 1),
    "service_date": (115, 8),
}
RECORD_LENGTH = 122
DATE_FIELDS = ("delivery_date", "service_date")
NULL_DATE_SENTINEL = "00000000"
# License plate used for vehicles that are not registered yet.
PLACEHOLDER_PLATE = "99"

# A movement file reports vehicles entering or leaving the fleet; other files only refresh details.
IS_MOVEMENT_FILE = "(substring(file_name, 18, 2) <=> '01')"


def parse_records(feed: DataFrame) -> DataFrame:
    """Parse `vehicle_record` into typed columns and set `bad_field` to the first invalid date field, if any."""
    raw_fields = derive(
        feed,
        **{
            name: extract_fixed_width_field("vehicle_record", *field_spec)
            for name, field_spec in LAYOUT.items()
        },
    )
    with_dates = derive(
        raw_fields, **{f"_{name}": parse_compact_date(name) for name in DATE_FIELDS}
    )
    invalid_date_cases = " ".join(
        f"WHEN {name} <> '{NULL_DATE_SENTINEL}' AND _{name} IS NULL THEN '{name}'"
        for name in DATE_FIELDS
    )
    typed_records = derive(
        with_dates,
        **{name: f"_{name}" for name in DATE_FIELDS},
        cv_indicator="CASE WHEN cv_indicator IN ('C', 'V') THEN cv_indicator END",
        bad_field=f"CASE {invalid_date_cases} END",
    )
    return typed_records.drop(*(f"_{name}" for name in DATE_FIELDS))


def parse_all_records(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse all records and add their run metadata. `received_at` is null if the run is not in `runs`."""
    return parse_records(lookup_join(feed, runs, ["run_id"], "left"))


def parse_listed_records(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse the records that belong to `runs` and add their run metadata."""
    return parse_records(lookup_join(feed, runs, ["run_id"]))


def get_movement_records(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the fleet addition (I) and removal (D) records from movement files."""
    return parse_listed_records(feed, runs.filter(IS_MOVEMENT_FILE)).filter(
        "status_code IN ('I', 'D')"
    )


def find_unloadable_records(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the records that a load leaves in staging, each with its rejection reason."""
    records = parse_all_records(feed, runs)
    invalid_records = parse_listed_records(feed, runs).filter("bad_field IS NOT NULL")
    failed_runs = invalid_records.selectExpr("run_id", "true AS run_failed").distinct()
    with_reason = lookup_join(
        records, failed_runs, ["run_id"], "left", within=runs
    ).selectExpr(
        "record_id",
        "run_id",
        """CASE WHEN run_id IS NULL THEN 'no_run'
                WHEN received_at IS NULL THEN 'unlisted_run'
                WHEN bad_field IS NOT NULL THEN 'bad_date'
                WHEN run_failed THEN 'failed_run' END AS reason""",
        "vehicle_record",
    )
    return with_reason.filter("reason IS NOT NULL")
