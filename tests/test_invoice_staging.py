"""Tests for the invoice staging jobs and the cycle that orchestrates them with the extract."""

from collections import Counter
from datetime import timedelta

import pytest

from fleetledger.plans import invoice_staging
from fleetledger.plans.invoice_cycle import run_invoice_cycle
from tests.support import (
    EARLIER,
    NOW,
    Stopped,
    to_multiset,
    header,
    line,
    fail_after_commit,
    build_stored_invoice_row,
)


def test_replaying_stale_payment_update_is_noop(store_of):
    store = store_of(
        invoice_headers=[header(1, creation_date=EARLIER)],
        payment_updates=[
            {"invoice_id": 1, "payment": "Y", "staged_at": NOW},
            {"invoice_id": 1, "payment": "P", "staged_at": NOW - timedelta(days=1)},
            {"invoice_id": 1, "payment": "N"},
            {"invoice_id": 2, "payment": "Y", "staged_at": NOW},
        ],
    )
    invoice_staging.merge_payment_updates(store)
    quarantined = store.read(invoice_staging.PAYMENT_QUARANTINE).select(
        "invoice_id", "reason"
    )
    assert to_multiset(quarantined) == Counter([(1, "no_time"), (2, "no_header")])

    store.table("payment_updates").replace(
        store.read("payment_updates").filter("payment = 'P'")
    )
    invoice_staging.merge_payment_updates(store)
    assert to_multiset(
        store.read("invoice_headers").select("payment", "updated_at", "region")
    ) == Counter([("Y", NOW, "EU")])


def test_every_header_is_either_accepted_or_rejected(store_of):
    oversized_fields = {"inv_type": "x" * 26, "plate_number": "x" * 41}
    store = store_of(
        invoice_headers=[
            header(1),
            header(2, **oversized_fields),
            header(3, **oversized_fields),
            header(4),
        ],
        invoice_lines=[line(1, tag="TOO LONG", run_id="6"), line(4, tag="TOO LONG")],
        extract_state=[build_stored_invoice_row(3, "Sent")],
    )
    invoice_staging.validate_column_widths(store)
    assert to_multiset(
        store.read(invoice_staging.ACCEPTED_HEADERS).select("invoice_id")
    ) == Counter([(1,), (3,)])
    assert to_multiset(
        store.read(invoice_staging.REJECTED_HEADERS).select("invoice_id")
    ) == Counter([(2,), (4,)])


def test_cycle_interrupted_after_extract_resumes_at_send(store_of):
    store = store_of(
        invoice_headers=[header(1)],
        invoice_lines=[line(1)],
        extract_state=[build_stored_invoice_row(1, "Error")],
        payment_updates=[{"invoice_id": 1, "payment": "Y", "staged_at": NOW}],
    )
    with fail_after_commit("extract_state"), pytest.raises(Stopped):
        run_invoice_cycle(store, NOW)
    totals = run_invoice_cycle(store.reopened(), NOW)
    assert to_multiset(
        totals.select("sent_status", "records", "bucket_total")
    ) == Counter([("Sent", 1, 100)])
