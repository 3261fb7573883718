"""Tests for the CLI, invoked the way a scheduler would invoke it."""

from collections import Counter

import pytest

from fleetledger.cli import main
from tests.support import (
    to_multiset,
    header,
    line,
    build_fixed_width_record,
    run,
    write_table,
)


def run_cli(store, command: str) -> None:
    assert (
        main(
            [*command.split(), "--input", store.input_dir, "--output", store.output_dir]
        )
        == 0
    )


def test_feed_file_to_export_end_to_end(spark, store_of, tmp_path):
    store = store_of(feed_runs=[run(1)])
    (tmp_path / "landing/run_id=1").mkdir(parents=True)
    (tmp_path / "landing/run_id=1/feed.txt").write_text(
        build_fixed_width_record(country="FR", vin="A", license="L", status_code="I")
    )
    run_cli(store, f"queue-feed --landing {tmp_path}/landing")
    run_cli(store, "load-vehicles --job-time 2024-07-01")
    run_cli(store, "batch-values --runs 1 --batch-size 5")
    run_cli(store, f"export --to {tmp_path}/export --tables value_batches")
    batches = spark.read.parquet(f"{tmp_path}/export/value_batches.parquet")
    assert to_multiset(batches.select("vs_value", "batch_no")) == Counter([("A-L", 1)])


def test_count_and_extract_region_with_earlier_release(store_of):
    store = store_of(
        invoice_headers=[header(1, payment="Y"), header(2, region="AP")],
        invoice_lines=[line(1)],
    )
    run_cli(store, "count-invoices --region EU")
    assert to_multiset(store.read("invoice_counts").select("invoices")) == Counter(
        {(1,): 2}
    )
    run_cli(store, "extract --job-time 2024-07-01 --region EU --release initial")
    assert to_multiset(
        store.read("extract_state").select("invoice_id", "sent_status")
    ) == Counter([(1, "Sent")])


def test_list_backlog_filters_by_run(store_of):
    requests = [("7", "b"), ("7", "a"), ("7", "a"), ("8", "c")]
    store = store_of(
        invoice_backlog=[
            {"run_id": run_id, "invoice_number": number} for run_id, number in requests
        ]
    )
    run_cli(store, "list-backlog --runs 7")
    assert to_multiset(
        store.read("backlog_lists").select("entries", "invoice_list")
    ) == Counter([(3, "a,b")])


def test_stream_and_query_commands_write_output(spark, store_of, tmp_path):
    store = store_of(invoice_headers=[header(1)])
    (tmp_path / "landing/invoice_lines").mkdir(parents=True)
    write_table(
        tmp_path / "landing/invoice_lines/a.parquet", "invoice_lines", [line(1)] * 2
    )
    run_cli(store, f"stream line-dedup --landing {tmp_path}/landing")
    assert store.read("distinct_lines").count() == 1
    run_cli(store, "query invoice_header_checks")
    assert spark.read.parquet(store.path("invoice_header_checks.parquet")).count() == 1


def test_extract_requires_job_time(capsys):
    with pytest.raises(SystemExit):
        main(["extract", "--output", "anywhere"])
    assert "--job-time" in capsys.readouterr().err
