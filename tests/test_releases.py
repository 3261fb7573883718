"""Test each release's rules against hand-written expected results."""

from decimal import Decimal
from itertools import product

import pytest

from fleetledger.invoices.releases import RELEASES
from fleetledger.plans.invoice_extract import run_extract
from fleetledger.sources.store import Store
from tests.support import NOW, header, line, build_stored_invoice_row, write_tables

# Expected status of a valid invoice after one extract. Rows are the previous status ('new': not stored, '-': null)
# and columns are the payment flag.
PAYMENT_STATUSES = ("Y", "P", "N", None)
STATUS_TRANSITIONS = {
    "initial": """
        new     Sent    -       Sent    -
        -       Sent    N       Sent    N
        N       N       N       N       N
        Sent    Paid    Sent    Sent    Sent
        Error   Sent    Error   Error   Error
        Paid    Paid    Paid    Paid    Paid
        Manual  Manual  Manual  Manual  Manual
        Hold    Hold    Hold    Hold    Hold""",
    "full_payment_only": """
        new     Paid    -       Sent    -
        -       Paid    N       Sent    N
        N       N       N       N       N
        Sent    Paid    Sent    Sent    Sent
        Error   Sent    Error   Error   Error
        Paid    Paid    Paid    Paid    Paid
        Manual  Manual  Manual  Manual  Manual
        Hold    Hold    Hold    Hold    Hold""",
    "strict": """
        new     Paid    Paid    Sent    -
        -       Paid    Paid    Sent    N
        N       Paid    Paid    N       N
        Sent    Paid    Sent    Sent    Sent
        Error   Sent    Error   Error   Error
        Paid    Paid    Paid    Paid    Paid
        Manual  Manual  Manual  Manual  Manual
        Hold    Hold    Hold    Hold    Hold""",
    "max_backfill": """
        new     Paid    Paid    Sent    -
        -       Paid    Paid    Sent    N
        N       Paid    Paid    N       N
        Sent    Paid    Sent    Sent    Sent
        Error   Sent    Sent    Error   Sent
        Paid    Paid    Paid    Paid    Paid
        Manual  Manual  Manual  Manual  Manual
        Hold    Hold    Hold    Hold    Hold""",
    "reprocess": """
        new     Paid    Paid    Sent    -
        -       Paid    Paid    Sent    N
        N       Paid    Paid    N       N
        Sent    Paid    Sent    Sent    Sent
        Error   Sent    Error   Error   Error
        Paid    Paid    Paid    Sent    N
        Manual  Paid    Paid    Sent    N
        Hold    Hold    Hold    Hold    Hold""",
}
CASES = list(
    product(
        ["new", "-", "N", "Sent", "Error", "Paid", "Manual", "Hold"], PAYMENT_STATUSES
    )
)
REBATE, TWO_AREAS, TWO_ORDERS, ORDER_GAP, REPEATED, SENT_FAULTY, NO_ORDER, MOVED = (
    range(100, 108)
)


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory) -> dict[str, dict]:
    """Run one extract per release and return the state rows, keyed by release and invoice ID."""
    required_fields = {"po_number": "PO1", "area_number": "11111"}
    folder = write_tables(
        tmp_path_factory.mktemp("releases"),
        invoice_headers=[
            *(
                header(n, payment=payment, created_by=7)
                for n, (_, payment) in enumerate(CASES)
            ),
            *map(
                header,
                (REBATE, TWO_AREAS, TWO_ORDERS, ORDER_GAP, REPEATED, NO_ORDER, MOVED),
            ),
            header(SENT_FAULTY, payment="Y"),
        ],
        invoice_lines=[
            *map(line, range(len(CASES))),
            line(REBATE, tag="IC", amount=Decimal(-12)),
            line(TWO_AREAS, po_segment1="P7", lookup_code="33333"),
            line(TWO_AREAS, po_segment1="P7", lookup_code="22222", line_number=2),
            line(TWO_ORDERS, po_segment1="P8"),
            line(TWO_ORDERS, po_segment1="P7", line_number=2),
            line(ORDER_GAP, po_segment1="P7"),
            line(ORDER_GAP, line_number=2),
            *[line(REPEATED), line(REPEATED), line(REPEATED, run_id="6")],
            line(SENT_FAULTY, tag="XX"),
            line(NO_ORDER, conv_po_num=None),
            line(MOVED, conv_po_num=None),
        ],
        extract_state=[
            *(
                build_stored_invoice_row(
                    n, status.strip("-") or None, **required_fields
                )
                for n, (status, _) in enumerate(CASES)
                if status != "new"
            ),
            build_stored_invoice_row(SENT_FAULTY, "Sent", **required_fields),
            build_stored_invoice_row(MOVED, None, region="AP"),
        ],
    )
    states_by_release = {}
    for name, release in RELEASES.items():
        store = Store.scratch(spark, folder)
        run_extract(store, NOW, release)
        states_by_release[name] = {
            row.invoice_id: row for row in store.read("extract_state").collect()
        }
    return states_by_release


@pytest.mark.parametrize("release", RELEASES)
def test_status_transitions_by_payment_flag(states, release):
    rows = map(str.split, STATUS_TRANSITIONS[release].strip().splitlines())
    expected = {
        (before, payment): status
        for before, *after in rows
        for payment, status in zip(PAYMENT_STATUSES, after)
    }
    assert {
        case: states[release][n].sent_status or "-" for n, case in enumerate(CASES)
    } == expected


@pytest.mark.parametrize(
    ("invoice_id", "column", "oldest_to_newest"),
    [
        (0, "created_by", [-1] * 5),
        (REBATE, "ic", [-12, 12, 12, 12, 12]),
        (REBATE, "frm_ic", ["120}"] * 5),
        (TWO_AREAS, "po_number", ["P7", "PO1", "PO1", "P7", "PO1"]),
        (TWO_AREAS, "area_number", ["22222", "22222", "22222", "33333", "22222"]),
        (TWO_ORDERS, "po_number", ["PO1", "PO1", "PO1", "P8", "PO1"]),
        (ORDER_GAP, "po_number", ["PO1", "P7", "P7", "P7", "P7"]),
        (REPEATED, "bo", [300, 100, 100, 100, 100]),
        (SENT_FAULTY, "sent_status", ["Manual", "Paid", "Paid", "Paid", "Paid"]),
        (NO_ORDER, "sent_status", ["Sent", None, None, None, None]),
        (
            NO_ORDER,
            "error_desc",
            [
                None,
                *["PO Number Missing"] * 2,
                " PO Number Missing",
                "PO Number Missing",
            ],
        ),
        (MOVED, "sent_status", ["Sent"] * 5),
    ],
)
def test_column_values_across_releases(states, invoice_id, column, oldest_to_newest):
    assert [
        states[release][invoice_id][column] for release in STATUS_TRANSITIONS
    ] == oldest_to_newest
