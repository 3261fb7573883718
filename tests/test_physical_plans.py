"""Tests for the physical plan properties that the jobs rely on at scale."""

from itertools import pairwise

import pytest

from fleetledger.invoices import queries as invoices
from fleetledger.invoices.lines import summarize_lines, with_line_summary
from fleetledger.invoices.selection import Scope, count_invoices
from fleetledger.operators import skew
from fleetledger.operators.ordered import (
    SLICE_COLUMN,
    build_ordered_groups,
    running_sum,
)
from fleetledger.plans.invoice_extract import (
    PENDING_STATE,
    extract_by_region,
    run_extract,
)
from fleetledger.plans.vehicle_load import load_vehicles
from fleetledger.reports import queries as reports
from fleetledger.sources.schemas import (
    EXTRACTED_STATE,
    conform_to_schema,
    read_table,
    read_tables,
)
from fleetledger.vehicles import queries as vehicles
from tests.support import (
    NOW,
    header,
    line,
    get_query_plan,
    scans_of,
    settings,
    shuffles_run,
)


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_line_checks_share_one_shuffle_and_one_sort(spark, awkward):
    plan = get_query_plan(summarize_lines(read_table(spark, awkward, "invoice_lines")))
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_feed_parsing_does_not_shuffle(spark, awkward):
    assert "Exchange hashpartitioning" not in get_query_plan(
        vehicles.vehicle_feed_parse(spark, awkward)
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, awkward, monkeypatch):
    assert "Broadcast" in get_query_plan(vehicles.vehicle_org_lookup(spark, awkward))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_query_plan(
        vehicles.vehicle_org_lookup(spark, awkward)
    )


def test_region_filter_is_pushed_down_and_columns_are_pruned(spark, awkward):
    plan = get_query_plan(
        count_invoices(
            *read_tables(spark, awkward, "invoice_headers", "extract_state"), "EU"
        ),
        "formatted",
    )
    assert "EqualTo(region,EU)" in plan
    assert "ReadSchema: struct<invoice_id:bigint,region:string,run_id:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        invoices.invoice_status,
        invoices.invoice_pages,
        invoices.backlog_region_lists,
        reports.invoice_vehicle_asof,
        reports.credit_note_matching,
        reports.vin_repair_candidates,
    ],
    ids=lambda query: query.__name__,
)
def test_large_table_plans_avoid_unscalable_operators(
    spark, awkward, monkeypatch, query
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    plan = get_query_plan(query(spark, awkward))
    assert not [
        node
        for node in ("Broadcast", "Cartesian", "SinglePartition", "EvalPython")
        if node in plan
    ]


@pytest.fixture
def hot_invoice(store_of, tiny_parts):
    lines = [line(5, line_number=number) for number in range(300)] + [
        line(n, run_id="6") for n in range(10)
    ]
    return store_of(invoice_headers=map(header, range(10)), invoice_lines=lines)


def test_full_extract_with_skewed_invoice_scans_lines_four_times(spark, hot_invoice):
    with scans_of(spark, "invoice_lines") as scans:
        run_extract(hot_invoice, NOW)
    assert len(scans) == 4


@pytest.mark.parametrize("part_rows", ["20", "1000"], ids=["sliced", "whole"])
def test_full_extract_shuffles_headers_totals_and_state_once_each(
    spark, hot_invoice, part_rows
):
    hot_invoice.table("extract_state").replace(
        conform_to_schema(spark.range(3).toDF("invoice_id"), EXTRACTED_STATE)
    )
    with settings(spark, {skew.MIN_PART_ROWS_SETTING: part_rows}), shuffles_run(
        spark
    ) as shuffles:
        run_extract(hot_invoice, NOW)
    (header_columns,) = [
        columns for columns in shuffles if columns & {"check_date", "header_check_date"}
    ]
    (totals_columns,) = [
        columns
        for columns in shuffles
        if "total_cost" in columns and SLICE_COLUMN not in columns
    ]
    (state_columns,) = [columns for columns in shuffles if "sent_status" in columns]
    assert not (header_columns | totals_columns | state_columns) & {
        "header_error",
        "line_error",
        "company",
        "last_matched",
    }


def test_line_sort_stage_contains_no_slice_or_header_joins(hot_invoice):
    summary_df = summarize_lines(hot_invoice.read("invoice_lines"))
    plan = get_query_plan(summary_df)
    assert (plan.count("Sort ["), plan.count("Join")) == (1, 0)
    plan_nodes = get_query_plan(
        with_line_summary(hot_invoice.read("invoice_headers"), summary_df)
    ).splitlines()
    (union_parent,) = [
        parent for parent, child in pairwise(plan_nodes) if "Union" in child
    ]
    assert "Exchange hashpartitioning" in union_parent


@pytest.mark.parametrize(("broadcast_bytes", "expected_scans"), [(1 << 20, 2), (0, 4)])
def test_paginated_extract_pushes_down_run_and_id_filters(
    spark, hot_invoice, monkeypatch, broadcast_bytes, expected_scans
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    with scans_of(spark, "invoice_lines") as scans:
        run_extract(hot_invoice, NOW, scope=Scope("EU", "7", offset=4, limit=3))
    assert len(scans) == expected_scans
    for scan in scans:
        assert (
            "GreaterThanOrEqual(invoice_id,4), LessThanOrEqual(invoice_id,6)" in scan
            and "created_by" not in scan
        )
        assert "EqualTo(run_id,7)" in scan or "amount" not in scan
    assert (
        hot_invoice.read("extract_state").filter("invoice_id = 5").first().bo == 30_000
    )


def test_region_extract_writes_few_files_without_shuffling_new_state(spark, store_of):
    headers = [header(n, region="EU" if n % 2 else "AP") for n in range(40)]
    store = store_of(invoice_headers=headers, invoice_lines=map(line, range(40)))
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), shuffles_run(spark) as shuffles:
        extract_by_region(store, NOW)
    assert shuffles and not [
        columns for columns in shuffles if {"header_region", "frm_bo"} <= columns
    ]
    assert len(store.read(PENDING_STATE).inputFiles()) > 2
    assert (
        sum("_write=" in file for file in store.read("extract_state").inputFiles()) == 2
    )


def test_vehicle_load_scans_raw_feed_twice(spark, awkward_store):
    with scans_of(spark, "vehicle_feed") as scans:
        load_vehicles(awkward_store, NOW)
    assert len(scans) == 2


def test_chained_scans_of_sliced_group_add_no_shuffle(spark, tiny_parts):
    groups = build_ordered_groups(
        spark.range(500).selectExpr("id % 2 AS key", "id", "id AS total"),
        ["key"],
        ["id"],
    )
    for output_column, input_column in (
        ("once", "total"),
        ("twice", "once"),
        ("thrice", "twice"),
    ):
        groups = groups.scan(**{output_column: running_sum(input_column)})
        assert get_query_plan(groups.sliced).count("Exchange hashpartitioning") == 1
