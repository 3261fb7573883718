"""Test streaming jobs with mid-batch failures, late data and duplicate rows."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.plans.invoice_extract import EXTRACT_REJECTS
from fleetledger.streaming import backlog, invoices, payments, vehicles
from fleetledger.streaming.landing import read_landing
from tests.support import (
    NOW,
    to_multiset,
    build_feed_rows,
    header,
    line,
    run,
    fail_after_commit,
    build_stored_invoice_row,
    write_table,
)


@pytest.fixture
def job(tmp_path):
    """Return a factory for runners that write rows to the landing folder and run a streaming job to completion."""

    def make_runner(store, start_query, *tables):
        def run_stream(*deliveries):
            for table, rows in zip(tables, deliveries):
                folder = tmp_path / "landing" / table
                folder.mkdir(parents=True, exist_ok=True)
                write_table(
                    folder / f"{len(list(folder.iterdir()))}.parquet", table, rows
                )
            streams = [
                read_landing(store.spark, str(tmp_path / "landing"), table)
                for table in tables
            ]
            start_query(store.reopened(), *streams).awaitTermination()

        return run_stream

    return make_runner


def crash_before_checkpoint(run_stream, table: str, *deliveries) -> None:
    """Fail the job after it commits to the table but before Spark checkpoints the batch."""
    with fail_after_commit(table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream(*deliveries)


def test_replayed_batch_does_not_advance_status_twice(store_of, job):
    store = store_of(
        invoice_lines=[line(1)], extract_state=[build_stored_invoice_row(1, "Error")]
    )
    run_stream = job(store, invoices.start_invoice_extract, "invoice_headers")
    crash_before_checkpoint(
        run_stream,
        "extract_state",
        [header(1, payment="Y"), header(2, inv_type="x" * 26)],
    )
    run_stream()
    assert to_multiset(store.read("extract_state").select("sent_status")) == Counter(
        [("Sent",)]
    )
    assert store.read(EXTRACT_REJECTS).count() == 1


def test_redelivered_header_is_ignored_unless_changed(store_of, job):
    store = store_of(
        invoice_lines=[line(1), line(1, run_id="8")],
        extract_state=[build_stored_invoice_row(1, "Error")],
    )
    run_stream = job(store, invoices.start_invoice_extract, "invoice_headers")
    run_stream([header(1, payment="Y")] * 2)
    run_stream([header(1, payment="Y"), header(1, payment="Y", last_update_date=NOW)])
    assert store.read("extract_state").first().sent_status == "Sent"
    run_stream([header(1, payment="Y", run_id="8")])
    assert store.read("extract_state").first().sent_status == "Paid"


def test_late_record_from_older_run_does_not_overwrite_master(store_of, job):
    store = store_of(
        feed_runs=[run(1, day=1), run(2, day=2)],
        vehicle_master=[{"vin": "A", "country": "FR"}],
    )
    run_stream = job(store, vehicles.start_vehicle_master, "vehicle_feed")
    first_batch = build_feed_rows(
        (2, {"vin": "A", "license": "ONE"}),
        (2, {"license": "NO VIN"}),
        (2, {"service_date": "1"}),
    )
    crash_before_checkpoint(run_stream, vehicles.FEED_QUARANTINE, first_batch)
    run_stream(
        build_feed_rows(
            (1, {"vin": "A", "license": "LATE"}), (2, {"vin": "A", "license": "TWO"})
        )
    )
    assert to_multiset(store.read("vehicle_master").select("license")) == Counter(
        [("ONE",), ("TWO",), ("NO VIN",)]
    )
    assert to_multiset(
        store.read(vehicles.FEED_QUARANTINE).select("reason")
    ) == Counter([("bad_service_date",)])


def test_line_dedup_keeps_first_occurrence(store_of, job):
    store = store_of()
    run_stream = job(store, invoices.start_line_dedup, "invoice_lines")
    crash_before_checkpoint(
        run_stream, invoices.DISTINCT_LINES, [line(1, created_by=1)] * 3
    )
    run_stream([line(1, created_by=2), line(None, created_by=2)])
    deduplicated_df = store.read(invoices.DISTINCT_LINES).select(
        "invoice_id", "created_by"
    )
    assert to_multiset(deduplicated_df) == Counter([(1, 1), (None, 2)])


def test_window_counts_are_unaffected_by_batch_replay(store_of, job):
    store = store_of(feed_runs=[run(1)])
    run_stream = job(store, vehicles.start_fleet_movements, "vehicle_feed")
    crash_before_checkpoint(
        run_stream, vehicles.FLEET_MOVEMENTS, build_feed_rows((1, {}), (1, {}))
    )
    run_stream(build_feed_rows((1, {"status_code": "D"})))
    assert to_multiset(
        store.read(vehicles.FLEET_MOVEMENTS).drop("window_start")
    ) == Counter({("FR", 2, 1, 1): 7})


def test_batch_does_not_rewrite_buffered_lines_of_other_invoices(store_of, job):
    store = store_of()
    run_stream = job(
        store, invoices.start_header_line_match, "invoice_headers", "invoice_lines"
    )
    run_stream([], [line(n, creation_date=NOW) for n in (1, 2)])
    run_stream([header(1, creation_date=NOW)], [])
    run_stream([header(n, creation_date=NOW) for n in (1, 2)], [])
    buffer_table = store.table(invoices.WAITING_LINES)
    assert [
        buffer_table.written_by(write.label).count() for write in buffer_table.history()
    ] == [2, 0, 0]
    assert to_multiset(
        store.read(invoices.LINE_ARRIVALS).select("invoice_id", "on_time_rows")
    ) == Counter([(1, 1), (2, 1)])


def test_lines_are_buffered_until_header_arrives_and_counted_once(
    store_of, job, monkeypatch
):
    monkeypatch.setattr(invoices, "BATCHES_PER_SWEEP", 3)
    store = store_of()
    run_stream = job(
        store, invoices.start_header_line_match, "invoice_headers", "invoice_lines"
    )
    run_stream(
        [],
        [
            line(1, creation_date=NOW + timedelta(minutes=minutes))
            for minutes in (-61, -60, 360, 361)
        ],
    )
    crash_before_checkpoint(
        run_stream, invoices.LINE_ARRIVALS, [header(1, creation_date=NOW)], []
    )
    run_stream([], [line(1, creation_date=NOW)])
    assert to_multiset(
        store.read(invoices.LINE_ARRIVALS).select("on_time_rows", "amount")
    ) == Counter([(3, 300)])
    assert store.read(invoices.WAITING_LINES).isEmpty()


def test_late_payment_update_corrects_status(store_of, job):
    store = store_of()
    run_stream = job(store, payments.start_payment_status, "payment_updates")
    partial_payment = {"invoice_id": 1, "payment": "P", "staged_at": NOW}
    crash_before_checkpoint(run_stream, payments.PAYMENT_STATUS, [partial_payment])
    assert store.read(payments.PAYMENT_STATUS).first().sent_status == "Paid"
    run_stream(
        [
            partial_payment,
            {"invoice_id": 1, "payment": "N", "staged_at": NOW - timedelta(weeks=3)},
        ]
    )
    status_df = store.read(payments.PAYMENT_STATUS).select(
        "sent_status", "updates", "paid_at"
    )
    assert to_multiset(status_df) == Counter([("Sent", 2, None)])


def test_late_attempt_merges_two_bursts(store_of, job):
    def build_attempts(*minute_offsets):
        return [
            {
                "invoice_number": "INV-1",
                "creation_date": NOW + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        ]

    store = store_of()
    run_stream = job(store, backlog.start_backlog_bursts, "invoice_backlog")
    crash_before_checkpoint(
        run_stream, backlog.BACKLOG_BURSTS, build_attempts(0, 60, 91)
    )
    run_stream(build_attempts(30))
    assert to_multiset(
        store.read(backlog.BACKLOG_BURSTS).select("attempts")
    ) == Counter([(3,), (1,)])
