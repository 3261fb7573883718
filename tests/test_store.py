"""Test that table writes are atomic, and idempotent per label."""

from collections import Counter
from types import SimpleNamespace

import pytest

from fleetledger.plans.invoice_extract import run_extract
from fleetledger.sources import store as store_module
from fleetledger.sources.deliveries import append_new_files
from fleetledger.sources.scratch import CHECKPOINT_SETTING, get_checkpoint_dir
from fleetledger.sources.store import Store, Table
from tests.support import (
    NOW,
    to_multiset,
    header,
    line,
    build_stored_invoice_row,
    write_table,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key string, value int"
    ).coalesce(1)


def test_prepared_write_is_invisible_until_committed(spark, table, rows):
    table.replace(rows(("a", 1)))
    pending_write = table.prepare(rows(("b", 2)), "replace")
    reader = Table(spark, table.path)
    snapshot_df = reader.read()
    table.commit(pending_write)
    assert to_multiset(snapshot_df) == Counter([("a", 1)])
    assert to_multiset(reader.read()) == Counter([("b", 2)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="lost executor"):
        table.append(
            rows(("b", 2)).selectExpr(
                "key", "int(raise_error('lost executor')) AS value"
            ),
            "step",
        )
    assert not table.has("step")
    table.append(rows(("b", 2)), "step")
    table.append(rows(("b", 2)), "step")
    assert to_multiset(table.read()) == Counter([("a", 1), ("b", 2)])


@pytest.mark.parametrize("nulls_match", [True, False])
def test_latest_upsert_replaces_all_rows_for_key(table, rows, nulls_match):
    table.replace(rows(("a", 1), ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(rows(("a", 2), ("b", 2), (None, 2)), ["key"], nulls_match=nulls_match)
    table.upsert(rows(("b", 3), ("b", 3)), ["key"], nulls_match=nulls_match)
    null_key_rows = [(None, 2)] if nulls_match else [(None, 1), (None, 2)]
    assert to_multiset(table.read()) == Counter(
        [("a", 2), ("b", 3), ("b", 3), ("c", 1), *null_key_rows]
    )


def test_upserts_are_compacted_at_threshold(table, rows, monkeypatch):
    monkeypatch.setattr(store_module, "UPSERTS_PER_COMPACTION", 2)
    table.upsert(rows(("a", 1), ("b", 1)), ["key"], "first")
    table.upsert(rows(("a", 2)), ["key"], "second")
    assert table.history()[-1].mode == "replace"
    assert table.has("first")
    assert to_multiset(table.read()) == Counter([("a", 2), ("b", 1)])


def test_read_skips_writes_before_last_replace(table, rows, monkeypatch):
    table.append(rows(("a", 1)))
    table.upsert(rows(("a", 2)), ["key"])
    table.replace(rows(("b", 3)))
    table.append(rows(("c", 4)))
    opened_writes, get_location = [], table._location
    monkeypatch.setattr(
        table,
        "_location",
        lambda write: opened_writes.append(write.number) or get_location(write),
    )
    assert (to_multiset(table.read()), opened_writes) == (
        Counter([("b", 3), ("c", 4)]),
        [3, 4],
    )


def test_commit_fails_after_concurrent_write(spark, table, rows):
    pending_write = table.prepare(rows(("a", 1)), "replace")
    Table(spark, table.path).replace(rows(("b", 2)))
    with pytest.raises(RuntimeError, match="has changed"):
        table.commit(pending_write)


def test_append_rejects_column_type_change(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(TypeError, match="migrate"):
        table.append(rows(("a", 1)).selectExpr("key", "string(value)"))


def test_partition_values_round_trip(table, rows):
    values = [(key, 1) for key in ("7", "007", "a/b=c%", " ", "eu", "EU", "Süd", None)]
    table.append(rows(*values), partition_by="key")
    assert to_multiset(table.read()) == Counter(values)


def test_reading_missing_table_raises_without_fallback_schema(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(empty_as={"key": "string"}).dtypes == [("key", "string")]


def test_append_new_files_is_idempotent_and_converts_empty_strings_to_null(
    store_of, tmp_path
):
    store = store_of(retention_list=[{"unit": "U1"}])
    write_table(
        tmp_path / "more.parquet", "retention_list", [{"unit": "", "license": " "}]
    )
    for _ in range(2):
        append_new_files(store, "retention_list", str(tmp_path / "more.parquet"))
    assert to_multiset(store.read("retention_list")) == Counter(
        [("U1", None), (None, " ")]
    )


def test_exported_extract_state_can_seed_new_store(spark, store_of, tmp_path):
    store = store_of(
        invoice_headers=[header(1)],
        invoice_lines=[line(1)],
        extract_state=[build_stored_invoice_row(2, "Paid")],
    )
    run_extract(store, NOW)
    store.export(str(tmp_path / "next"), ["extract_state"])
    new_store = Store(spark, str(tmp_path / "next"), str(tmp_path / "later"))
    assert to_multiset(new_store.read("extract_state")) == to_multiset(
        store.read("extract_state")
    )


def test_cluster_requires_configured_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_checkpoint_dir(
            mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_cluster_session({}))
