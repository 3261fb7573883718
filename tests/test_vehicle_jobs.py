"""Tests for the vehicle jobs' side outputs, failure handling and recovery."""

from collections import Counter
from datetime import timedelta

import pytest

from fleetledger.plans import feed_ingest, vehicle_upkeep
from fleetledger.plans.daily_cycle import DailyCycle
from fleetledger.plans.vehicle_load import LOAD_REPORT, load_vehicles
from fleetledger.sources.deliveries import append_new_files
from tests.support import (
    MOVEMENT_FILE,
    NOW,
    REFRESH_FILE,
    Stopped,
    to_multiset,
    build_feed_rows,
    run,
    fail_before_commit,
    write_table,
)


@pytest.fixture
def store(store_of):
    """Build a store where run 2 was received before run 1 and run 3 contains an invalid date."""
    return store_of(
        feed_runs=[
            run(1, REFRESH_FILE, day=2),
            run(2, MOVEMENT_FILE, day=1),
            run(3, MOVEMENT_FILE, day=3),
        ],
        lookup_values=[
            {"lookup_type": "FLEET_LOAD_ORG_ID", "lookup_code": "FR", "meaning": "81"}
        ],
        vehicle_feed=build_feed_rows(
            (1, {"vin": "A", "license": "NEWEST"}),
            (2, {"vin": "A", "license": "NEWER"}),
            (2, {"vin": "B", "license": "99"}),
            (2, {"vin": "B", "license": "REAL"}),
            (2, {"vin": "B", "license": "ABROAD", "country": "ZZ"}),
            (3, {"vin": "C", "license": "SOUND"}),
            (3, {"vin": "A", "delivery_date": "20230229"}),
        ),
        vehicle_master=[
            {"vin": "A", "country": "FR", "license": "OLD"},
            {"vin": "C", "country": "FR", "license": "KEPT", "unit": "U1"},
            {"vin": "D", "country": "FR", "license": "MARKED", "record_status": "X"},
        ],
        retention_list=[{"unit": "U1"}, {"license": "KEPT"}],
    )


def values(store, table: str, column: str) -> list:
    return sorted(row[0] for row in store.read(table).select(column).collect())


def assert_loaded(store) -> None:
    assert values(store, "vehicle_master", "license") == [
        "99",
        "ABROAD",
        "KEPT",
        "NEWEST",
        "REAL",
    ]
    assert values(store, "value_changes", "vs_value") == [
        "A-NEWER",
        "B-99",
        "B-ABROAD",
        "B-REAL",
    ]
    assert values(store, "vehicle_feed", "run_id") == [3, 3]


def test_load_sets_audit_columns_and_reports_each_run(store, caplog):
    report_df = load_vehicles(store, NOW).report()
    assert_loaded(store)
    new_row = store.read("vehicle_master").filter("license = 'REAL'").first()
    assert (
        new_row.org_id,
        new_row.object_number,
        new_row.created_by,
        new_row.creation_date,
    ) == ("81", "IN-1", "clerk", NOW)
    assert {row.run_id: row.error_text for row in report_df.collect()} == {
        1: None,
        2: None,
        3: "Bad date in 1 record(s), first in record 7",
    }
    assert "lookup value: ZZ" in caplog.text


@pytest.mark.parametrize("order", [(2, 1), (1, 2)])
def test_loading_runs_individually_matches_combined_load(store, order):
    for run_id in order:
        load_vehicles(store, NOW, [run_id])
    assert_loaded(store)


@pytest.mark.parametrize("table", ["vehicle_master", "value_changes", "vehicle_feed"])
def test_next_load_completes_interrupted_load(store, table):
    with fail_before_commit(table), pytest.raises(Stopped):
        load_vehicles(store, NOW)
    assert values(store, LOAD_REPORT, "outcome") == [
        "failed",
        "interrupted",
        "interrupted",
    ]
    assert (
        store.read(LOAD_REPORT).filter("run_id = 1").first().error_text
        == f"Writing {table} failed: Stopped: {table}"
    )
    load_vehicles(store.reopened(), NOW + timedelta(hours=1))
    assert_loaded(store)
    assert values(store, LOAD_REPORT, "outcome") == ["failed", "loaded", "loaded"]


def test_records_arriving_after_interrupted_load_are_not_lost(store, tmp_path):
    with fail_before_commit("vehicle_feed"), pytest.raises(Stopped):
        load_vehicles(store, NOW)
    (late_record,) = build_feed_rows((1, {"vin": "E", "license": "LATE"}))
    write_table(
        tmp_path / "late.parquet", "vehicle_feed", [late_record | {"record_id": 8}]
    )
    append_new_files(store, "vehicle_feed", str(tmp_path / "late.parquet"))
    load_vehicles(store, NOW + timedelta(hours=1))
    assert "LATE" in values(store, "vehicle_master", "license")


def test_typed_staging_is_loaded_per_run_and_purged_last(store):
    staging_table = feed_ingest.VEHICLE_STAGING
    with fail_before_commit("vehicle_feed"), pytest.raises(Stopped):
        feed_ingest.stage_waiting_feed(store)
    for _ in range(2):
        feed_ingest.stage_waiting_feed(store)
    with fail_before_commit("value_changes"), pytest.raises(Stopped):
        load_vehicles(store, NOW, [1], staging_table)
    assert (
        values(store, "vehicle_feed", "run_id"),
        values(store, staging_table, "run_id"),
    ) == ([], [1, 2, 2, 2, 2, 3])

    load_vehicles(store, NOW, [2, 3], staging_table)
    assert values(store, "vehicle_master", "license") == [
        "99",
        "ABROAD",
        "KEPT",
        "NEWEST",
        "REAL",
    ]
    assert values(store, "value_changes", "vs_value") == [
        "A-NEWER",
        "B-99",
        "B-ABROAD",
        "B-REAL",
    ]
    assert values(store, staging_table, "license") == ["SOUND"]


def test_duplicates_are_dropped_only_from_specified_runs(store_of):
    duplicates = [
        {"run_id": run_id, "vin": "A", "country": "FR", "license": "99"}
        for run_id in (1, 1, 1, 2, 2)
    ]
    store = store_of(vehicle_master=duplicates, feed_runs=[run(1), run(2)])
    vehicle_upkeep.drop_duplicates(store, [1])
    assert values(store, "vehicle_master", "run_id") == [1, 1, 2, 2]


def test_retention_list_is_preserved_when_master_commit_fails(store):
    with fail_before_commit("vehicle_master"), pytest.raises(Stopped):
        vehicle_upkeep.apply_retention_list(store)
    assert store.read("retention_list").count() == 2


def test_rebatching_run_keeps_equal_values_in_same_batch(store_of):
    changes = [
        {"batch_id": run_id, "action": "I", "vs_value": value}
        for run_id in (1, 2)
        for value in "abbbc"
    ]
    store = store_of(value_changes=changes)
    vehicle_upkeep.batch_value_changes(store)
    vehicle_upkeep.batch_value_changes(store, [2], batch_size=2)
    batches_df = store.read(vehicle_upkeep.VALUE_BATCHES).select("batch_id", "batch_no")
    assert to_multiset(batches_df) == Counter({(1, 1): 5, (2, 1): 4, (2, 3): 1})


def test_late_file_is_inserted_into_history_in_order(store_of, tmp_path):
    store = store_of(
        feed_runs=[run(day, day=day) for day in (1, 2, 3)],
        vehicle_feed=build_feed_rows(
            (1, {"vin": "A", "license": "ONE"}), (3, {"vin": "A", "license": "ONE"})
        ),
    )
    vehicle_upkeep.record_history(store)
    store.table("vehicle_feed").replace(store.read("vehicle_feed").filter("false"))
    write_table(
        tmp_path / "late.parquet",
        "vehicle_feed",
        build_feed_rows((2, {"vin": "A", "license": "TWO"})),
    )
    append_new_files(store, "vehicle_feed", str(tmp_path / "late.parquet"))
    vehicle_upkeep.record_history(store)
    versions_df = store.read(vehicle_upkeep.VEHICLE_HISTORY).select(
        "version_no", "license"
    )
    assert to_multiset(versions_df) == Counter([(1, "ONE"), (2, "TWO"), (3, "ONE")])


def test_daily_cycle_stops_on_job_failure_and_resumes_on_rerun(store):
    with fail_before_commit("retention_list"):
        cycle = DailyCycle(store, NOW).run()
    assert [result.status for result in cycle.results] == [
        "done",
        "done",
        "failed",
        "skipped",
    ]
    with pytest.raises(RuntimeError, match="flag_retention failed: Stopped"):
        cycle.raise_on_failure()

    totals_df = DailyCycle(store.reopened(), NOW).run().raise_on_failure().totals()
    assert to_multiset(totals_df) == Counter(
        [("FR", 3, 1, 1, 3, 0, 1), ("ZZ", 1, 0, 0, 1, 0, 1)]
    )
    assert store.read("retention_list").isEmpty()


@pytest.mark.parametrize("table", ["vehicle_master", vehicle_upkeep.VALUE_BATCHES])
def test_next_daily_cycle_deduplicates_and_batches_runs_from_failed_cycle(store, table):
    with fail_before_commit(table):
        DailyCycle(store, NOW).run()
    DailyCycle(store.reopened(), NOW + timedelta(days=1)).run().raise_on_failure()
    assert values(store, "vehicle_master", "license") == [
        "ABROAD",
        "KEPT",
        "NEWEST",
        "REAL",
    ]
    assert values(store, vehicle_upkeep.VALUE_BATCHES, "batch_no") == [1] * 4
