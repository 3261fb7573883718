"""Tests for the invoice extract job: statuses, scope, restarts, and reports that rerun it under other rules."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from fleetledger.invoices.releases import (
    EARLIER_RELEASES,
    FULL_PAYMENT_ONLY,
    INITIAL,
    REPROCESS,
    STRICT,
)
from fleetledger.invoices.selection import Scope, count_invoices, select_invoices
from fleetledger.invoices.worksheet import with_state
from fleetledger.operators.keys import DuplicateKeyError
from fleetledger.plans import queries as jobs
from fleetledger.plans.invoice_extract import (
    EXTRACT_REJECTS,
    RegionalExtract,
    extract_by_region,
    run_extract,
)
from fleetledger.reports import queries as reports
from fleetledger.reports.release_changes import RESULT_COLUMNS
from fleetledger.sources.store import Store
from tests import brute_force
from tests.support import (
    EARLIER,
    NOW,
    assert_same_rows,
    to_multiset,
    header,
    line,
    build_stored_invoice_row,
)


def statuses(store) -> dict[int, str | None]:
    return dict(
        store.read("extract_state").select("invoice_id", "sent_status").collect()
    )


def test_extract_updates_state_and_writes_rejects_idempotently(store_of):
    store = store_of(
        invoice_headers=[
            header(1, payment="N"),
            header(2, payment="Y"),
            header(3, payment="N"),
            header(4, dealer_invoice_amt=Decimal(-1)),
            header(5, vin="TBA"),
            header(6, invoice_date="2024-05-02T10:00"),
            header(7),
        ],
        invoice_lines=map(line, range(1, 7)),
        extract_state=[
            build_stored_invoice_row(2, "Error"),
            build_stored_invoice_row(3, "Sent"),
            build_stored_invoice_row(8, "Paid"),
        ],
    )
    run_extract(store, NOW)
    run_extract(store.reopened(), NOW)

    state = store.read("extract_state").select(
        "invoice_id", "sent_status", "error_flag", "last_update_date", "frm_bo"
    )
    assert sorted(map(tuple, state.collect())) == [
        (1, "Sent", "N", NOW, "1000{"),
        (2, "Sent", "N", NOW, "1000{"),
        (3, "Sent", "N", EARLIER, None),
        (4, "Manual", "Y", NOW, None),
        (5, None, "Y", NOW, None),
        (7, None, "N", NOW, "0000000000{"),
        (8, "Paid", "N", EARLIER, None),
    ]
    assert to_multiset(store.read(EXTRACT_REJECTS)) == Counter(
        [(6, "EU", "invoice_date", 10, 16, NOW)]
    )

    run_extract(store, NOW + timedelta(days=1))
    paid = (
        store.read("extract_state")
        .filter("invoice_id = 2")
        .select("sent_status", "inv_status_code", "frm_bo")
    )
    assert to_multiset(paid) == Counter([("Paid", "P", "1000{")])


def test_paginated_extract_updates_only_selected_invoices(store_of):
    headers = [header(n, region="EU" if n % 2 else "AP") for n in range(10)]
    store = store_of(invoice_headers=headers, invoice_lines=map(line, range(10)))
    run_extract(store, NOW, scope=Scope(region="EU", offset=1, limit=2))
    assert statuses(store) == {3: "Sent", 5: "Sent"}


@pytest.mark.parametrize(
    ("release", "scope", "expected"),
    [
        (REPROCESS, Scope(), {1, 2, 3, 4}),
        (REPROCESS, Scope(run_id="7"), {1, 2}),
        (REPROCESS, Scope(offset=3), {4}),
        (REPROCESS, Scope(limit=0), set()),
        (STRICT, Scope(run_id="7"), {1, 3, 5}),
        (INITIAL, Scope(), {1, 3, 4, 5, 6}),
    ],
)
def test_selects_invoices_by_release_and_scope(store_of, release, scope, expected):
    run_ids = {1: "7", 2: "7", 3: "6", 4: "6", 5: None}
    store = store_of(
        invoice_headers=[
            *(header(n, run_id=run_id) for n, run_id in run_ids.items()),
            header(6, region=None),
        ],
        extract_state=[
            build_stored_invoice_row(2, "Paid"),
            build_stored_invoice_row(4, "Sent"),
        ],
    )
    invoices = with_state(store.read("invoice_headers"), store.read("extract_state"))
    assert {
        row.invoice_id for row in select_invoices(invoices, release, scope).collect()
    } == expected


def test_counts_invoices_by_region_and_run(store_of):
    headers = [
        header(1),
        header(2),
        header(3),
        header(4, run_id="6"),
        header(5, region="AP"),
    ]
    store = store_of(
        invoice_headers=headers, extract_state=[build_stored_invoice_row(2, "Paid")]
    )
    counts = count_invoices(
        store.read("invoice_headers"),
        store.read("extract_state"),
        "EU",
        "7",
        page_size=2,
    )
    assert to_multiset(counts) == Counter([("EU", "7", 3, 2, 2), ("EU", None, 3, 2, 2)])


@pytest.mark.parametrize(
    "tables",
    [
        {"invoice_headers": [header(1)] * 2},
        {"extract_state": [build_stored_invoice_row(1, None)] * 2},
    ],
)
def test_extract_fails_on_duplicate_invoice_id(store_of, tables):
    store = store_of(**tables)
    with pytest.raises(DuplicateKeyError):
        run_extract(store, NOW)
    assert not store.table("extract_state").history()


def test_interrupted_regional_extract_updates_each_invoice_once(store_of):
    regions = ["AP", "EU", "US"]
    headers = [
        header(n, region=region, payment="Y") for n, region in enumerate(regions)
    ]
    store = store_of(
        invoice_headers=[
            *headers,
            header(8, inv_type="x" * 26),
            header(9, region="ZA", inv_type="x" * 26),
        ],
        invoice_lines=map(line, range(3)),
        extract_state=[build_stored_invoice_row(n, "Error") for n in range(3)],
    )
    attempt = RegionalExtract.begin(store, NOW)
    store.table("extract_state").commit(attempt.write_region("AP"))
    attempt.write_region("EU")
    assert statuses(store.reopened()) == {0: "Sent", 1: "Error", 2: "Error"}

    extract_by_region(store.reopened(), NOW + timedelta(hours=1))
    extract_by_region(store.reopened(), NOW)
    assert statuses(store) == {0: "Sent", 1: "Sent", 2: "Sent"}
    assert to_multiset(store.read(EXTRACT_REJECTS).select("invoice_id")) == Counter(
        [(8,), (9,)]
    )


@pytest.mark.parametrize(
    "regions", [[], [None, "eu", " ", *["EU"] * 50]], ids=["no invoices", "odd regions"]
)
def test_regional_extract_matches_full_extract(
    spark, store_of, tmp_path, tiny_parts, regions
):
    regional_store = store_of(
        invoice_headers=[header(n, region=region) for n, region in enumerate(regions)],
        invoice_lines=[line(None), line(0), *map(line, range(len(regions)))],
        extract_state=[
            build_stored_invoice_row(1, "Error"),
            build_stored_invoice_row(99, None, region=None),
        ],
    )
    full_store = Store(spark, regional_store.input_dir, str(tmp_path / "whole"))
    extract_by_region(regional_store, NOW, INITIAL)
    run_extract(full_store, NOW, INITIAL)
    assert_same_rows(
        to_multiset(regional_store.read("extract_state")),
        to_multiset(full_store.read("extract_state")),
    )


@pytest.mark.parametrize(
    ("query", "release"),
    [
        (jobs.invoice_extract_initial, INITIAL),
        (jobs.invoice_extract_full_payment, FULL_PAYMENT_ONLY),
    ],
)
def test_earliest_releases_match_reference(spark, awkward, query, release):
    expected = Counter(
        (key, *row.values())
        for key, row in brute_force.run_reference_extract(awkward, release).items()
    )
    assert_same_rows(
        to_multiset(query(spark, awkward).select("invoice_id", *RESULT_COLUMNS)),
        expected,
    )


def test_rerun_until_stable_matches_repeated_full_extracts(spark, awkward):
    def get_status_fields(row):
        return row and (row["sent_status"], row["error_flag"], row["error_desc"])

    state, last_changes, iteration = brute_force.read_stored_state(awkward), {}, 0
    while iteration == max(last_changes.values(), default=0):
        iteration += 1
        previous_state, state = state, brute_force.run_reference_extract(
            awkward, STRICT, state
        )
        last_changes |= {
            key: iteration
            for key in state
            if get_status_fields(state[key])
            != get_status_fields(previous_state.get(key))
        }

    assert iteration > 2
    expected = Counter(
        (key, *get_status_fields(row), last_changes.get(key, 0))
        for key, row in state.items()
    )
    assert_same_rows(
        to_multiset(jobs.invoice_rerun_until_stable(spark, awkward)), expected
    )


def test_release_diff_matches_reference(spark, awkward):
    current = brute_force.run_reference_extract(awkward, REPROCESS)
    expected = Counter()
    for release in EARLIER_RELEASES:
        earlier = brute_force.run_reference_extract(awkward, release)
        for key in current | earlier:
            old, new = earlier.get(key, {}), current.get(key, {})
            if old != new:
                changed_columns = (
                    ",".join(name for name in RESULT_COLUMNS if old[name] != new[name])
                    if old and new
                    else "row"
                )
                expected[
                    release.name,
                    key,
                    old.get("sent_status"),
                    new.get("sent_status"),
                    changed_columns,
                ] += 1
    assert_same_rows(
        to_multiset(reports.extract_release_diff(spark, awkward)), expected
    )


def test_carry_over_audit_matches_reference(spark, awkward, tiny_parts):
    baseline = brute_force.run_reference_extract(awkward, REPROCESS)
    with_carry_over = brute_force.run_reference_extract(
        awkward, REPROCESS, carries_over=True
    )
    expected = Counter(
        (key, field, baseline[key][field], with_carry_over[key][field])
        for key in baseline
        for field in ("po_number", "area_number", "inv_status_code")
        if baseline[key][field] != with_carry_over[key][field]
    )
    assert len({field for _, field, _, _ in expected}) == 3
    actual = reports.extract_carry_over_audit(spark, awkward)
    assert_same_rows(
        to_multiset(actual.select("invoice_id", "field", "own_value", "carried_value")),
        expected,
    )
