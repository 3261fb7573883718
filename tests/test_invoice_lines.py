"""Example-based tests for invoice line validation, and checks that slicing an invoice preserves its summary."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from fleetledger.invoices.lines import summarize_lines, with_line_summary
from fleetledger.operators.skew import MIN_PART_ROWS_SETTING
from fleetledger.sources.schemas import read_table, read_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    header,
    line,
    get_query_plan,
    settings,
    write_tables,
)

INVOICE_LABEL = "Invoice number INV-1  Organization id 1"
COMPANY_MISMATCH_ERROR = (
    f";distribution lines having different company code for {INVOICE_LABEL}"
)
BUCKET_NOT_FOUND_ERROR = ";Bucket code not found in bucket mapping table."
PO_MATCHED_LINE = {"po_distribution_id": 1}
DISCOUNTED_LINE = {"line_number": 1, "discount": Decimal(-5)}

# Each example holds per-row overrides of a valid line with amount 100, and the expected invoice summary values.
EXAMPLES = {
    "no rows": ([], {"row_count": None, "line_error": None}),
    "a discount counts once per line": (
        [DISCOUNTED_LINE, DISCOUNTED_LINE | {"ccid": 2}],
        {"total_bo": 195},
    ),
    "tax can swallow the discount": (
        [DISCOUNTED_LINE | {"line_type": "TAX", "ccid": 0}, DISCOUNTED_LINE],
        {"total_bo": 100},
    ),
    "line 0 has no discount": (
        [DISCOUNTED_LINE | {"line_number": 0}],
        {"total_bo": 100},
    ),
    "repeats and other runs drop out": (
        [{}, {"line_number": 1, "created_by": 2}, {"run_id": "6"}],
        {"row_count": 1},
    ),
    "only some buckets are cost": (
        [{}, {"tag": "DT"}, {"tag": "LT"}],
        {"total_cost": 200, "total_lt": 100},
    ),
    "each foreign row adds a sentence": (
        [{"org_id": None}, {}, {"segment1": "20"}],
        {"line_error": COMPANY_MISMATCH_ERROR * 2},
    ),
    "the text is cut": (
        [{}] + [{"org_id": 2}] * 40,
        {"line_error": (COMPANY_MISMATCH_ERROR * 40)[:2000], "mismatches": 40},
    ),
    "a bucket fault may come first": (
        [{"tag": None}, {"org_id": 2}],
        {"line_error": BUCKET_NOT_FOUND_ERROR + COMPANY_MISMATCH_ERROR},
    ),
    "a later bucket fault is hidden": (
        [{}, {"org_id": 2}, {"tag": "bo"}],
        {"line_error": COMPANY_MISMATCH_ERROR},
    ),
    "a PO change restarts the text": (
        [{}, {"org_id": 2}, {"conv_po_num": "PO2"}, {"org_id": 2}],
        {
            "line_error": f"{INVOICE_LABEL}---Matched with multiple PO {COMPANY_MISMATCH_ERROR}"
        },
    ),
    "matched rows are compared with each other": (
        [
            PO_MATCHED_LINE | {"po_header_id": 1},
            {},
            PO_MATCHED_LINE | {"po_header_id": 2},
        ],
        {"line_error": f"{INVOICE_LABEL}--Matched with multiple PO "},
    ),
    "a row without a PO breaks the chain": (
        [{}, {"conv_po_num": None}, {"conv_po_num": "PO2"}],
        {"line_error": None},
    ),
    "a source's prefix is dropped": (
        [{}, PO_MATCHED_LINE | {"interface_source_code": "Ariba"}],
        {"line_po_number": "1"},
    ),
    "earlier rows do not fill in": (
        [{}, {"lookup_code": None}],
        {"line_area_number": None},
    ),
}


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory):
    rows = [
        line(invoice_id, **{"line_number": line_number} | overrides)
        for invoice_id, (line_overrides, _) in enumerate(EXAMPLES.values())
        for line_number, overrides in enumerate(line_overrides, 1)
    ]
    headers = map(header, range(len(EXAMPLES)))
    input_dir = write_tables(
        tmp_path_factory.mktemp("examples"),
        invoice_headers=headers,
        invoice_lines=rows[::-1],
    )
    headers, lines = read_tables(spark, input_dir, "invoice_headers", "invoice_lines")
    invoices = with_line_summary(headers, summarize_lines(lines)).collect()
    return {list(EXAMPLES)[invoice.invoice_id]: invoice for invoice in invoices}


@pytest.mark.parametrize("example", EXAMPLES)
def test_line_summary_matches_expected(judged, example):
    _, expected = EXAMPLES[example]
    assert {name: judged[example][name] for name in expected} == expected


def generate_large_invoices() -> list[dict]:
    """Generate large invoices with anomaly rates from 0 to 100%, so errors also occur on the first rows of slices."""
    rng = random.Random(7)
    anomalies = [
        *({"org_id": org} for org in (2, None)),
        *({"conv_po_num": po, "po_header_id": po and 2} for po in ("PO2", None)),
        *({"tag": tag} for tag in ("IC", "DT", None)),
        {"line_type": "TAX"},
        {"line_number": None, "lookup_code": None},
    ]
    rows = []
    for invoice_id, anomaly_rate in enumerate([0, 0.01, 0.02, 0.05, 0.2, 0.6, 1] * 2):
        for i in range(200):
            row = line(
                invoice_id,
                line_number=i // 25 - 2,
                ccid=i,
                discount=Decimal(-1),
                po_header_id=1,
            )
            row |= rng.choice([PO_MATCHED_LINE, {}]) | (
                rng.choice(anomalies) if rng.random() < anomaly_rate else {}
            )
            # Cover slices in which every row has a null company or a different company.
            row |= (
                {"org_id": None}
                if invoice_id == 8 or (invoice_id == 9 and i < 150)
                else {}
            )
            row |= {"org_id": 2} if invoice_id == 10 and i >= 25 else {}
            rows += [row] * rng.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize("all_staged", [False, True])
def test_sliced_summary_matches_unsliced_summary(spark, tmp_path, all_staged):
    lines = read_table(
        spark,
        write_tables(tmp_path, invoice_lines=generate_large_invoices()),
        "invoice_lines",
    )
    unsliced = summarize_lines(lines, all_staged)
    with settings(
        spark, {MIN_PART_ROWS_SETTING: "5", "spark.sql.shuffle.partitions": "64"}
    ):
        sliced = summarize_lines(lines, all_staged)
    assert "Union" in get_query_plan(sliced) and "Union" not in get_query_plan(unsliced)
    assert_same_rows(
        to_multiset(sliced.selectExpr("to_json(struct(*))")),
        to_multiset(unsliced.selectExpr("to_json(struct(*))")),
    )


@pytest.mark.parametrize("shuffle_by_invoice", [False, True])
def test_line_summary_joins_on_invoice_id_and_run_id(store_of, shuffle_by_invoice):
    header_keys = [
        (1, "7"),
        (1, "7"),
        (1, "6"),
        (1, "5"),
        (2, None),
        (None, "7"),
        (3, "7"),
    ]
    areas = {
        (1, "7"): "a",
        (1, "6"): "b",
        (1, "07"): "c",
        (2, None): "d",
        (2, "7"): "e",
        (None, "7"): "f",
    }
    store = store_of(
        invoice_headers=[
            header(invoice_id, run_id=run_id) for invoice_id, run_id in header_keys
        ],
        invoice_lines=[
            line(invoice_id, run_id=run_id, lookup_code=area)
            for (invoice_id, run_id), area in areas.items()
        ],
    )
    summary = summarize_lines(store.read("invoice_lines"))
    invoices = with_line_summary(
        store.read("invoice_headers"), summary, shuffle_by_invoice
    )
    matched = [(1, "7", "a"), (1, "7", "a"), (1, "6", "b")]
    unmatched = [(1, "5", None), (2, None, None), (None, "7", None), (3, "7", None)]
    assert to_multiset(
        invoices.select("invoice_id", "run_id", "line_area_number")
    ) == Counter(matched + unmatched)
