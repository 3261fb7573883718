"""Invoice-level validation: credit notes, VINs, column widths and completeness."""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import derive, literal
from fleetledger.functions.text import null_safe_concat

VIN_LENGTH = 17
# Placeholders entered by purchasing until the real area or PO number is known.
PLACEHOLDER_AREA = "00000"
PLACEHOLDER_PO_PREFIX = "0000"

# The downstream ledger expects these exact error messages.
CREDIT_NOTE_TEXT = "Credit notes set to Manual status in current instance of program"
BAD_VIN_TEXT = "--VIN is not in correct format "
NO_LINES_TEXT = "No Lines Data imported to ATP tables"
NO_AREA_TEXT = "Area Number Missing"

# Maximum lengths, in characters, of columns that are wider in staging than in the extract.
HEADER_WIDTHS = {"invoice_date": 10, "inv_type": 25, "segment1": 30, "plate_number": 40}
LINE_WIDTHS = {"tag": 5, "conv_po_num": 20}
# Aggregates over an invoice's current rows.
MAX_LINE_LENGTH_AGGS = {
    f"longest_{name}": f"max(length({name}))" for name in LINE_WIDTHS
}

# Header values are copied only when an invoice is first inserted, so they can only overflow then.
_LENGTHS = {
    **{name: f"IF(was_stored, NULL, length(header_{name}))" for name in HEADER_WIDTHS},
    **{name: f"longest_{name}" for name in LINE_WIDTHS},
}
_WIDTHS = HEADER_WIDTHS | LINE_WIDTHS
IS_OVERLONG = (
    "(("
    + " OR ".join(f"{_LENGTHS[name]} > {width}" for name, width in _WIDTHS.items())
    + ") IS TRUE)"
)


def check_headers(headers: DataFrame) -> DataFrame:
    """Add the `is_credit` and `bad_vin` flags and the `header_error` message. A null VIN is not flagged."""
    flagged_df = derive(
        headers,
        is_credit="(dealer_invoice_amt < 0) IS TRUE",
        bad_vin=rf"(vin RLIKE r'\A[A-Za-z0-9 ]{{{VIN_LENGTH}}}\z') IS FALSE",
    )
    vin_error = null_safe_concat(
        "'Invoice number '", "invoice_number", literal(BAD_VIN_TEXT)
    )
    error_expr = f"CASE WHEN is_credit THEN '{CREDIT_NOTE_TEXT}' WHEN bad_vin THEN {vin_error} END"
    return derive(flagged_df, header_error=error_expr)


def find_overlong_values(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and column that exceeds its maximum width. Values are never truncated."""
    stack_args = ", ".join(
        f"'{name}', {width}, {_LENGTHS[name]}" for name, width in _WIDTHS.items()
    )
    unpivot_expr = (
        f"stack({len(_WIDTHS)}, {stack_args}) AS (column_name, max_width, longest)"
    )
    lengths_df = invoices.filter(IS_OVERLONG).selectExpr(
        "invoice_id", "header_region AS region", unpivot_expr
    )
    return lengths_df.filter("longest > max_width")


def reset_incomplete_invoices(
    invoices: DataFrame, condition: str, missing_po_text: str
) -> DataFrame:
    """Clear the status of unflagged invoices that lack rows, a PO or an area, so that they are retried.

    Only checks invoices matching `condition`, and expects a null `row_count` for those with no rows.
    Adds a `problem` column with the reason.
    """
    validated_df = derive(
        invoices,
        problem=f"""CASE WHEN ({condition} AND error_flag <> 'Y') IS NOT TRUE THEN NULL
                         WHEN row_count IS NULL THEN 'no_lines'
                         WHEN po_number IS NULL OR startswith(po_number, '{PLACEHOLDER_PO_PREFIX}') THEN 'no_po'
                         WHEN area_number IS NULL OR area_number = '{PLACEHOLDER_AREA}' THEN 'no_area' END""",
    )
    return derive(
        validated_df,
        sent_status="CASE WHEN problem IS NULL THEN sent_status END",
        error_desc=f"""CASE problem WHEN 'no_lines' THEN '{NO_LINES_TEXT}'
                                    WHEN 'no_po' THEN {null_safe_concat("error_desc", literal(missing_po_text))}
                                    WHEN 'no_area' THEN '{NO_AREA_TEXT}'
                                    ELSE error_desc END""",
    )
