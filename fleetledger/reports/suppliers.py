"""Supplier reports for accounts payable: duplicate invoices, credit note matching and invoice ageing."""

from datetime import date

from pyspark.sql import DataFrame

from fleetledger.functions.amounts import cast_to_total_type, total
from fleetledger.functions.dates import parse_leading_date
from fleetledger.functions.expressions import (
    all_not_null,
    derive,
    literal,
    aggregate_by,
)
from fleetledger.functions.text import clean_identifier
from fleetledger.invoices.selection import IS_FINAL
from fleetledger.operators.ordered import (
    preceding_last,
    running_last,
    build_ordered_groups,
    running_row_number,
    running_sum,
)
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize

# Ageing report columns, mapped to predicates on invoice age in days.
AGE_BANDS = {
    "upto_30": "age <= 30",
    "upto_60": "age BETWEEN 31 AND 60",
    "upto_90": "age BETWEEN 61 AND 90",
    "over_90": "age > 90",
    "undated": "age IS NULL",
}


def find_duplicate_invoices(headers: DataFrame) -> DataFrame:
    """Return invoices that share a supplier, amount and normalized number, with statistics for each group."""
    key = ["vendor_id", "clean_number", "dealer_invoice_amt"]
    cleaned = derive(headers, clean_number=clean_identifier("invoice_number"))
    purchases = cleaned.filter(
        "vendor_id IS NOT NULL AND dealer_invoice_amt > 0 AND clean_number <> ''"
    )
    group_stats = aggregate_by(
        purchases,
        key,
        original_id="min(invoice_id)",
        copies="count(*)",
        paid_copies="count_if(payment IN ('Y', 'P'))",
    )
    duplicates = salted_join(
        purchases.select("invoice_id", *key), group_stats.filter("copies > 1"), key
    )
    return duplicates.select(
        "invoice_id",
        "vendor_id",
        "clean_number",
        "original_id",
        "copies",
        "paid_copies",
    )


def match_credit_notes(headers: DataFrame) -> DataFrame:
    """Match each credit note to the latest purchase for the same supplier and vehicle on or before its date.

    Purchases and credits are scanned together in date order per supplier and vehicle. A purchase's
    remaining balance is its amount plus the change in the running credit total since that purchase.
    """
    entries = headers.filter("dealer_invoice_amt <> 0").selectExpr(
        "invoice_id",
        "vendor_id",
        "vin",
        "dealer_invoice_amt AS amount",
        "dealer_invoice_amt < 0 AS is_credit",
        f"{parse_leading_date('invoice_date')} AS day",
    )
    entries = entries.filter(f"is_credit OR {all_not_null('vendor_id', 'vin', 'day')}")
    matched = (
        build_ordered_groups(
            entries, ["vendor_id", "vin"], ["day", "is_credit", "invoice_id"]
        )
        .scan(credited=running_sum("IF(is_credit, amount, 0)"))
        .scan(
            purchase=running_last(
                "IF(is_credit, NULL, struct(invoice_id, day, amount, credited))"
            )
        )
        .rows()
    )
    return derive(
        matched.filter("is_credit"), purchase="IF(day IS NULL, NULL, purchase)"
    ).selectExpr(
        "invoice_id AS credit_id",
        "purchase.invoice_id AS matched_id",
        "datediff(day, purchase.day) AS days_after",
        f"{cast_to_total_type('purchase.amount + credited - purchase.credited')} AS remaining",
    )


def age_open_invoices(state: DataFrame, as_of: date) -> DataFrame:
    """Sum open amounts by age band per region and supplier, and rank the suppliers within each region."""
    invoices = derive(
        state.filter(f"NOT {IS_FINAL}"),
        age=f"datediff({literal(as_of)}, {parse_leading_date('invoice_date')})",
    )
    supplier_totals = aggregate_by(
        invoices,
        ["region", "vendor_id"],
        invoices="count(*)",
        open_amount=total("dealer_invoice_amt"),
        **{
            band: total("dealer_invoice_amt", condition)
            for band, condition in AGE_BANDS.items()
        },
        oldest_days="max(age)",
    )
    with_sort_key = materialize(derive(supplier_totals, largest_first="-open_amount"))

    # Tied suppliers share the lowest row number among them, as with SQL RANK().
    ranked = (
        build_ordered_groups(with_sort_key, ["region"], ["largest_first", "vendor_id"])
        .scan(place=running_row_number(), amount_above=preceding_last("open_amount"))
        .scan(region_rank=running_last("IF(open_amount <=> amount_above, NULL, place)"))
        .rows()
    )
    return ranked.selectExpr(*supplier_totals.columns, "region_rank")
