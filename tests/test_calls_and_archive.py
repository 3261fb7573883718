"""Tests for paginated extract calls and the archiving of settled invoices."""

from collections import Counter

import pytest

from fleetledger.plans.extract_calls import CALL_LOG, Call, process_extract_calls
from tests.support import (
    NOW,
    Stopped,
    to_multiset,
    header,
    line,
    fail_before_commit,
    build_stored_invoice_row,
)

EXPECTED_LOG_ROWS = [
    ("EU", "7", 0, 2, 3, 0, 1, 2, 0, 0, 0, 0, NOW),
    ("EU", "7", 2, 2, 0, 1, 1, 0, 0, 0, 0, 1, NOW),
    ("AP", "8", 0, 1, 1, 0, 1, 0, 1, 0, 0, 0, NOW),
]


@pytest.fixture
def staged(store_of):
    return store_of(
        invoice_headers=[
            *[
                header(1, payment="Y"),
                header(2),
                header(3),
                header(4, inv_type="x" * 26),
            ],
            *[header(5, region="AP", run_id="8", payment="Y"), header(6, region=None)],
        ],
        invoice_lines=[
            line(1),
            line(2),
            line(2),
            line(2, run_id="6"),
            line(5, run_id="8"),
        ],
        extract_state=[build_stored_invoice_row(1, "Error")],
    )


def statuses(store) -> dict:
    return dict(
        store.read("extract_state").select("invoice_id", "sent_status").collect()
    )


def test_call_updates_only_its_page_and_is_processed_once(staged):
    process_extract_calls(staged, NOW, 2, [Call("EU", "7")])
    assert (statuses(staged), to_multiset(staged.read(CALL_LOG))) == (
        {1: "Sent", 2: "Sent"},
        Counter(EXPECTED_LOG_ROWS[:1]),
    )
    process_extract_calls(staged, NOW, 2)
    assert (statuses(staged), to_multiset(staged.read(CALL_LOG))) == (
        {1: "Sent", 2: "Sent", 3: None, 5: "Paid"},
        Counter(EXPECTED_LOG_ROWS),
    )


@pytest.mark.parametrize("table", ["extract_state", CALL_LOG])
def test_call_is_logged_only_after_state_is_committed(staged, table):
    with fail_before_commit(table), pytest.raises(Stopped):
        process_extract_calls(staged, NOW, 2)
    assert not staged.table(CALL_LOG).exists()
    process_extract_calls(staged.reopened(), NOW, 2)
    assert (statuses(staged)[1], to_multiset(staged.read(CALL_LOG))) == (
        "Sent",
        Counter(EXPECTED_LOG_ROWS),
    )
