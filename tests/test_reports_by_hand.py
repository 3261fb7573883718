"""Test reports and control totals on small inputs with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from fleetledger.plans import feed_ingest, invoice_staging, migrations
from fleetledger.reports import queries as reports
from fleetledger.vehicles import queries as vehicles
from tests.support import (
    REFRESH_FILE,
    to_multiset,
    build_feed_rows,
    header,
    line,
    build_fixed_width_record,
    run,
    build_stored_invoice_row,
    write_tables,
)


def test_credit_notes_apply_to_latest_prior_purchase(spark, tmp_path):
    entries = [
        (1, 100, 1),
        (2, 200, 5),
        (3, 300, 5),
        (4, 400, 20),
        (5, -250, 5),
        (6, -100, 9),
    ]
    headers = [
        header(
            n,
            vendor_id=1,
            dealer_invoice_amt=Decimal(amount),
            invoice_date=f"2024-05-{day:02}",
        )
        for n, amount, day in entries
    ]
    headers += [
        headers[-1] | {"invoice_id": 7, "vendor_id": 2},
        headers[-1] | {"invoice_id": 8, "invoice_date": "May"},
    ]
    result_df = reports.credit_note_matching(
        spark, write_tables(tmp_path, invoice_headers=headers)
    )
    assert to_multiset(result_df) == Counter(
        [(5, 3, 0, 50), (6, 3, 4, -50), (7, None, None, None), (8, None, None, None)]
    )


def test_invoice_aging_uses_whole_days_and_ranks_ties_equally(spark, tmp_path):
    def build_invoice(invoice_id, vendor_id, amount, age_days, status="Sent"):
        invoice_date = (
            None if age_days is None else str(date(2024, 7, 1) - timedelta(age_days))
        )
        return build_stored_invoice_row(
            invoice_id,
            status,
            vendor_id=vendor_id,
            dealer_invoice_amt=Decimal(amount),
            invoice_date=invoice_date,
        )

    state_rows = [
        build_invoice(n, 1, 2**n, age_days)
        for n, age_days in enumerate([-1, 30, 31, 60, 61, 90, 91, None])
    ]
    state_rows += [
        build_invoice(10, 2, 255, 0, None),
        build_invoice(11, None, -5, None),
        build_invoice(12, 2, 999, 0, "Paid"),
    ]
    assert to_multiset(
        reports.open_invoice_aging(
            spark, write_tables(tmp_path, extract_state=state_rows)
        )
    ) == Counter(
        [
            ("EU", 1, 8, 255, 3, 12, 48, 64, 128, 91, 1),
            ("EU", 2, 1, 255, 255, 0, 0, 0, 0, 0, 1),
            ("EU", None, 1, -5, 0, 0, 0, 0, -5, None, 3),
        ]
    )


def test_vin_repair_matches_within_edit_distance_one(spark, tmp_path):
    known_vin = "QTESTVEHICLE00012"
    input_vins = [
        known_vin,
        "qtest-vehicle 00012",
        known_vin[1:],
        f"{known_vin}9",
        "QTESTVEHICLEX0012",
        "QTESTVEHICLE00021",
        None,
    ]
    headers = [header(n, vin=vin) for n, vin in enumerate(input_vins)]
    folder = write_tables(
        tmp_path,
        invoice_headers=headers,
        vehicle_master=[{"vin": known_vin}] * 2 + [{"vin": known_vin[1:]}],
    )
    expected = [
        (1, known_vin, known_vin, 0),
        *((n, known_vin, input_vins[n], 1) for n in (2, 3, 4)),
    ]
    assert to_multiset(reports.vin_repair_candidates(spark, folder)) == Counter(
        expected
    )


def test_fleet_size_counts_state_changes_and_fills_date_gaps(spark, tmp_path):
    removed_status = {"status_code": "D"}
    folder = write_tables(
        tmp_path,
        feed_runs=[run(1), run(2, day=2), run(3, REFRESH_FILE, day=5)],
        vehicle_master=[
            {"vin": "A", "country": "FR"},
            {"vin": "B", "country": "FR"} | removed_status,
        ],
        vehicle_feed=build_feed_rows(
            *[
                (1, {"vin": "A"}),
                (1, {"vin": "B"}),
                (1, {"vin": "C"}),
                (1, {"vin": "C"} | removed_status),
            ],
            *[(2, {"vin": "A"} | removed_status), (3, {"vin": "D"})],
        ),
    )
    expected = [
        ("FR", date(2024, 4, 1), 2, 1, 0),
        ("FR", date(2024, 4, 2), 2, 0, 0),
        ("FR", date(2024, 4, 3), 1, 0, 1),
    ]
    assert to_multiset(vehicles.fleet_daily_size(spark, folder)) == Counter(expected)


def test_ingest_totals_reconcile_with_input_lines(store_of, tmp_path):
    valid_record = build_fixed_width_record(
        country="FR", vin="A", delivery_date="20240105"
    )
    invalid_record = build_fixed_width_record(
        country="FR", vin="B", delivery_date="20240909", service_date="1"
    )
    (tmp_path / "landing/run_id=1").mkdir(parents=True)
    (tmp_path / "landing/run_id=1/a.txt").write_text(
        "\n".join([valid_record, f"{valid_record}+", "FR", "", invalid_record])
    )
    store = store_of(feed_runs=[run(1)])
    feed_ingest.ingest_feed_files(store, str(tmp_path / "landing"))
    expected = [
        (1, "FR", 3, 1, 1, 1, 1, date(2024, 1, 5)),
        (1, None, 1, 0, 1, 0, 0, None),
    ]
    assert to_multiset(feed_ingest.compute_ingest_totals(store)) == Counter(expected)


def test_staging_totals_and_rows_per_run(store_of):
    store = store_of(
        invoice_headers=[
            header(1, vendor_name="Süd"),
            header(2, dealer_invoice_amt=None, vin=None),
        ],
        invoice_lines=[
            line(1),
            line(1),
            line(None, run_id=None, amount=Decimal("0.001"), tag=None),
        ],
    )
    headers_table = "invoice_headers"
    lines_table = "invoice_lines"
    assert to_multiset(invoice_staging.compute_staging_totals(store)) == Counter(
        [
            (headers_table, "7", 2, 2, 100, 30),
            (lines_table, "7", 2, 1, 200, 10),
            (lines_table, None, 1, 0, Decimal("0.001"), 3),
        ]
    )
    assert to_multiset(migrations.count_rows_per_run(store)) == Counter(
        [
            (headers_table, "7", 2, "run_id"),
            (lines_table, "7", 2, "run_id"),
            (lines_table, None, 1, "run_id"),
        ]
    )
