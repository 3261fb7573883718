"""Tests for file ingestion, outbound files and schema migrations. Malformed file contents are synthetic."""

import bz2
import gzip
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from fleetledger.plans import feed_ingest, invoice_staging, migrations, outbound
from fleetledger.plans.invoice_cycle import run_invoice_cycle
from fleetledger.plans.vehicle_load import load_vehicles
from fleetledger.sources.csv_files import write_csv
from fleetledger.sources.deliveries import append_new_files
from fleetledger.sources.schemas import INVOICE_HEADERS, TABLES, read_table
from fleetledger.sources.store import Store
from tests.support import (
    NOW,
    Stopped,
    assert_same_rows,
    to_multiset,
    build_feed_rows,
    header,
    line,
    plans_run,
    build_fixed_width_record,
    run,
    fail_after_commit,
    fail_before_commit,
    build_stored_invoice_row,
)


def deliver(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")


@pytest.fixture
def empty_store(spark, tmp_path) -> Store:
    return Store(spark, None, str(tmp_path / "output"))


def test_feed_records_are_staged_or_quarantined_once(store_of, tmp_path):
    store = store_of(feed_runs=[run(1)])
    valid = build_fixed_width_record(country="FR", model="电动🚗", mileage="0000007")
    malformed = build_fixed_width_record(service_date="2024013X")
    deliver(tmp_path / "landing/run_id=1/a.txt", [valid, "", malformed])
    deliver(tmp_path / "landing/run_id=2/a.txt", [valid])
    for _ in range(2):
        feed_ingest.ingest_feed_files(store, str(tmp_path / "landing"))

    staged = store.read(feed_ingest.VEHICLE_STAGING).select(
        "model", "mileage", "created_by"
    )
    assert to_multiset(staged) == Counter(
        [("电动🚗", "0000007", "clerk"), (None, None, "clerk")]
    )
    quarantined = store.read(feed_ingest.FILE_QUARANTINE).select(
        "vehicle_record", "reason"
    )
    assert to_multiset(quarantined) == Counter(
        [(malformed, "bad_service_date"), (valid, "unlisted_run")]
    )


def test_queued_record_ids_continue_in_file_order(store_of, tmp_path, tiny_parts):
    store = store_of(vehicle_feed=build_feed_rows((9, {})))
    lines = [build_fixed_width_record(unit=f"U{i * 37 % 100}") for i in range(100)]
    deliver(tmp_path / "landing/run_id=1/a.txt", lines[:30])
    deliver(tmp_path / "landing/run_id=1/b.txt", lines[30:])
    for _ in range(2):
        feed_ingest.queue_feed_files(store, str(tmp_path / "landing"))
    queued = (
        store.read("vehicle_feed")
        .filter("run_id = 1")
        .select("record_id", "vehicle_record")
    )
    assert to_multiset(queued) == Counter(enumerate(lines, 2))


def build_csv_lines(table: str, invoice_id: int) -> list[str]:
    return [",".join(TABLES[table]), str(invoice_id) + "," * (len(TABLES[table]) - 1)]


@pytest.mark.parametrize(
    ("ingest", "table", "column"),
    [
        (feed_ingest.queue_feed_files, "vehicle_feed", "run_id"),
        (feed_ingest.ingest_feed_files, feed_ingest.VEHICLE_STAGING, "run_id"),
        (invoice_staging.ingest_headers, "invoice_headers", "invoice_id"),
        (invoice_staging.ingest_lines, "invoice_lines", "invoice_id"),
    ],
)
def test_late_arriving_file_is_ingested_exactly_once(
    store_of, tmp_path, ingest, table, column
):
    def write_landing_file(run_id):
        lines = (
            [build_fixed_width_record(vin="A")]
            if column == "run_id"
            else build_csv_lines(table, run_id)
        )
        deliver(tmp_path / f"landing/run_id={run_id}/part [{run_id}] 100%.txt", lines)

    store = store_of(feed_runs=map(run, (1, 2, 3)))
    write_landing_file(1)
    ingest(store, str(tmp_path / "landing"))
    write_landing_file(2)
    with fail_before_commit(table), pytest.raises(Stopped):
        ingest(store, str(tmp_path / "landing"))
    write_landing_file(3)
    for landing_dir in ("landing/", "landing/run_id=3"):
        ingest(store.reopened(), f"{tmp_path}/{landing_dir}")
    assert to_multiset(store.read(table).select(column)) == Counter([(1,), (2,), (3,)])


def test_late_parquet_files_get_run_id_from_partition_path(
    spark, empty_store, tmp_path
):
    for run_id in (1, 2):
        spark.range(1).toDF("record_id").write.parquet(
            str(tmp_path / f"landing/run_id={run_id}")
        )
        append_new_files(empty_store, "vehicle_feed", str(tmp_path / "landing"))
    assert to_multiset(empty_store.read("vehicle_feed").select("run_id")) == Counter(
        [(1,), (2,)]
    )


def test_ingested_files_are_loaded_and_malformed_run_is_replaced(store_of, tmp_path):
    store = store_of(feed_runs=[run(1), run(2)])
    deliver(tmp_path / "landing/run_id=1/a.txt", [build_fixed_width_record(vin="A")])
    deliver(
        tmp_path / "landing/run_id=2/a.txt",
        [build_fixed_width_record(vin="B"), build_fixed_width_record(service_date="1")],
    )
    feed_ingest.ingest_feed_files(store, str(tmp_path / "landing"))
    load_vehicles(store, NOW, source=feed_ingest.VEHICLE_STAGING)
    vins = (
        to_multiset(store.read(table).select("vin"))
        for table in ("vehicle_master", feed_ingest.VEHICLE_STAGING)
    )
    assert list(vins) == [Counter([("A",)]), Counter([("B",)])]

    feed_ingest.discard_runs(store, [2])
    deliver(
        tmp_path / "landing/run_id=2/repaired.txt",
        [build_fixed_width_record(vin="B"), build_fixed_width_record(vin="C")],
    )
    feed_ingest.ingest_feed_files(store, str(tmp_path / "landing"))
    load_vehicles(store, NOW + timedelta(days=1), source=feed_ingest.VEHICLE_STAGING)
    assert to_multiset(store.read("vehicle_master").select("vin")) == Counter(
        [("A",), ("B",), ("C",)]
    )


def test_reads_lf_and_crlf_and_preserves_quoted_newlines(empty_store, tmp_path):
    multiline_value = "a\r\nb\nc\r"
    empty_fields = "," * (len(INVOICE_HEADERS) - 2)
    for i, end in enumerate(("", "\r")):
        rows = [
            ",".join(INVOICE_HEADERS),
            f'{i}1,"{multiline_value}"{empty_fields}7',
            f'{i}2,{empty_fields}"7\r"',
            f"{i}3,{empty_fields}",
        ]
        deliver(tmp_path / f"headers/{i} a.csv", [row + end for row in rows])
    invoice_staging.ingest_headers(empty_store, str(tmp_path / "headers"))
    actual = empty_store.read("invoice_headers").select("inv_type", "run_id")
    assert to_multiset(actual) == Counter(
        [(multiline_value, "7"), (None, "7\r"), (None, None)] * 2
    )


def test_landing_files_are_scanned_once(spark, empty_store, tmp_path):
    deliver(tmp_path / "lines/a.csv", build_csv_lines("invoice_lines", 1))
    with plans_run(spark) as plans:
        invoice_staging.ingest_lines(empty_store, str(tmp_path / "lines"))
    assert sum("Scan csv" in plan or "Scan text" in plan for plan, _ in plans) == 1


def test_new_file_detection_runs_once_per_ingest(spark, empty_store, tmp_path):
    for name in ("a", "b", "b"):
        deliver(tmp_path / f"lines/{name}.csv", build_csv_lines("invoice_lines", 1))
        with plans_run(spark) as plans:
            invoice_staging.ingest_lines(empty_store, str(tmp_path / "lines"))
        assert sum("Scan binaryFile" in plan for plan, _ in plans) == 1
    assert to_multiset(empty_store.read("invoice_lines").select("invoice_id")) == {
        (1,): 2
    }
    assert len(empty_store.table("invoice_lines").history()) == 2


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_detects_line_endings_in_edge_case_files(empty_store, tmp_path, end):
    csv_header = ",".join(TABLES["invoice_lines"])
    empty_fields = "," * (len(TABLES["invoice_lines"]) - 1)
    quoted_header = ",".join(f'"{name.upper()}"' for name in TABLES["invoice_lines"])
    rows = f"{end}1{empty_fields}7{end}{empty_fields}{end}"
    files = {
        "marked {1} [2] 3%.csv": f"\ufeff{quoted_header}{rows}".encode(),
        "blank lines first.csv": f"{end * 5000}{csv_header}{rows}".encode(),
        "packed.csv.gz": gzip.compress(f"{csv_header}{rows}".encode()),
        "packed.csv.bz2": bz2.compress(f"{csv_header}{rows}".encode()),
        "no rows.csv": f"{csv_header}{end}".encode(),
        "no line end.csv": csv_header.encode(),
        "empty.csv": b"",
    }
    (tmp_path / "lines").mkdir()
    for name, content in files.items():
        (tmp_path / "lines" / name).write_bytes(content)
    invoice_staging.ingest_lines(empty_store, str(tmp_path / "lines"))
    assert to_multiset(
        empty_store.read("invoice_lines").select("invoice_id", "run_id")
    ) == {(1, "7"): 4, (None, None): 4}
    assert empty_store.read(invoice_staging.STAGING_QUARANTINE).isEmpty()


@pytest.mark.parametrize("end", ["", "\r"])
def test_rejects_csv_header_that_does_not_match_schema(empty_store, tmp_path, end):
    deliver(
        tmp_path / "lines/a.csv",
        [row + end for row in build_csv_lines("invoice_headers", 1)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        invoice_staging.ingest_lines(empty_store, str(tmp_path / "lines"))
    assert not empty_store.table("invoice_lines").exists()


def test_csv_round_trip_preserves_values(spark, awkward, empty_store, tmp_path):
    jobs = {
        "invoice_headers": invoice_staging.ingest_headers,
        "invoice_lines": invoice_staging.ingest_lines,
    }
    for name, ingest in jobs.items():
        source_df = read_table(spark, awkward, name)
        write_csv(source_df, str(tmp_path / name))
        ingest(empty_store, str(tmp_path / name))
        assert_same_rows(to_multiset(empty_store.read(name)), to_multiset(source_df))


def test_invalid_invoice_headers_are_quarantined(empty_store, tmp_path):
    empty_fields = "," * (len(INVOICE_HEADERS) - 2)
    rows = [
        f"1,STANDARD{empty_fields}",
        f",STANDARD{empty_fields}",
        f"two,STANDARD{empty_fields}",
        "3,too short",
    ]
    deliver(tmp_path / "headers/a.csv", [",".join(INVOICE_HEADERS), *rows])
    invoice_staging.ingest_headers(empty_store, str(tmp_path / "headers"))
    assert to_multiset(
        empty_store.read("invoice_headers").select("invoice_id")
    ) == Counter([(1,)])
    reasons = empty_store.read(invoice_staging.STAGING_QUARANTINE).select("reason")
    assert to_multiset(reasons) == Counter({("unreadable",): 2, ("no_invoice_id",): 1})


@pytest.fixture
def outgoing(store_of) -> Store:
    return store_of(
        extract_state=[
            build_stored_invoice_row(
                1, "Sent", dealer_invoice_amt=Decimal("1.25"), ic=Decimal(-12)
            ),
            build_stored_invoice_row(2, "Paid", dt=Decimal("0.001")),
            build_stored_invoice_row(3, "Error"),
        ]
    )


def test_outbound_lines_and_held_invoices(outgoing):
    for _ in range(2):
        outbound.send_invoices(outgoing, NOW)
    (file,) = Path(outgoing.path(outbound.OUTBOUND)).glob("*/region=EU/*.txt")
    assert (
        file.read_text()
        == "|".join(["1", "Sent", "12E", *["0000000000{"] * 10, "120}"]) + "\n"
    )
    held = outgoing.read(outbound.HELD_INVOICES).select("invoice_id", "reason")
    assert to_multiset(held) == Counter([(2, "Fraction of a cent in dt")])


def test_control_total_mismatch_blocks_publishing(outgoing, monkeypatch):
    write_files = outbound.write_files
    monkeypatch.setattr(
        outbound,
        "write_files",
        lambda df, path: write_files(df.withColumn("ic", -df.ic), path),
    )
    with pytest.raises(outbound.ControlTotalError, match="region EU"):
        outbound.send_invoices(outgoing, NOW)
    assert not list(Path(outgoing.path(outbound.OUTBOUND)).glob("2024*"))


def test_cycle_resumes_interrupted_send_without_duplicates(store_of):
    store = store_of(
        invoice_headers=[header(1, payment="Y"), header(2, payment="Y"), header(3)],
        invoice_lines=map(line, (1, 2, 3)),
        extract_state=[build_stored_invoice_row(1, "Error")],
    )
    with fail_after_commit(outbound.LAST_SENT), pytest.raises(Stopped):
        run_invoice_cycle(store, NOW)
    for days in (1, 2):
        run_invoice_cycle(store.reopened(), NOW + timedelta(days))
    files = Path(store.path(outbound.OUTBOUND)).glob("2024*/*/*.txt")
    sent = [
        (file.parts[-3][6:8], text[:6])
        for file in files
        for text in file.read_text().splitlines()
    ]
    assert sorted(sent) == [
        ("01", "1|Sent"),
        ("01", "2|Paid"),
        ("01", "3|Sent"),
        ("02", "1|Paid"),
    ]


def test_add_run_id_preserves_rows_and_is_idempotent(spark, empty_store):
    table = empty_store.table("invoice_lines")
    table.replace(spark.range(1))
    assert migrations.add_run_id(empty_store, ["invoice_lines"]) == ["invoice_lines"]
    table.append(spark.range(1, 2).selectExpr("id", "7L AS run_id"))
    assert migrations.add_run_id(empty_store, ["invoice_lines"]) == []
    assert to_multiset(table.read()) == Counter([(0, None), (1, 7)])


def test_retype_run_id_resumes_from_failed_table(spark, empty_store):
    names = ["invoice_headers", "invoice_lines", "extract_state"]
    for name in names:
        empty_store.table(name).replace(
            spark.range(2).selectExpr(
                "nullif(id * 100000000000000000, 0) AS run_id", "id"
            )
        )
    with fail_before_commit("invoice_lines"), pytest.raises(Stopped):
        migrations.retype_run_id(empty_store, names)
    assert migrations.retype_run_id(empty_store.reopened(), names) == names[1:]
    assert to_multiset(empty_store.read("invoice_lines")) == Counter(
        [(0, None), (1, "100000000000000000")]
    )


def test_migrates_input_tables_with_legacy_schema(spark, tmp_path):
    spark.range(1).toDF("invoice_id").write.parquet(
        str(tmp_path / "old/invoice_lines.parquet")
    )
    spark.range(7, 8).toDF("run_id").write.parquet(
        str(tmp_path / "old/invoice_backlog.parquet")
    )
    store = Store(spark, str(tmp_path / "old"), str(tmp_path / "output"))
    assert migrations.add_run_id(store, ["invoice_lines"]) == ["invoice_lines"]
    assert (
        len(migrations.retype_run_id(store, ["invoice_lines", "invoice_backlog"])) == 2
    )
    assert store.read("invoice_lines").dtypes == [
        ("invoice_id", "bigint"),
        ("run_id", "string"),
    ]
    assert to_multiset(store.read("invoice_backlog")) == Counter([("7",)])
