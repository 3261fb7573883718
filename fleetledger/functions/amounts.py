"""Exact monetary totals and the signed-overpunch encoding used in the ledger's flat files."""

TOTAL_TYPE = "decimal(28,3)"

# Signed overpunch: the characters that encode a final digit of 0-9 for each sign, and the encoding of zero.
POSITIVE_DIGITS = "{ABCDEFGHI"
NEGATIVE_DIGITS = "}JKLMNOPQR"
ENCODED_ZERO = "0000000000{"


def cast_to_total_type(amount: str) -> str:
    """Cast the amount to the decimal type used for all totals."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def total(amount: str, condition: str | None = None) -> str:
    """Sum the amount over rows matching `condition`, defaulting to 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {condition})" if condition else ""
    return cast_to_total_type(f"coalesce(sum({amount}){filter_clause}, 0)")


def in_whole_cents(amount: str) -> str:
    """Check whether the amount can be encoded without rounding."""
    return f"({amount} = round({amount}, 2))"


def encode_overpunch(amount: str) -> str:
    """Encode the amount in cents as signed overpunch: 5 becomes '50{' and -12 becomes '120}'.

    Null is encoded as zero. Fractional cents yield null so that amounts are never rounded silently.
    """
    # Extract the digits with string functions, which is several times faster than dividing wide decimals.
    amount_str = f"string(CAST({amount} AS decimal(38,2)))"
    return f"""CASE
        WHEN {amount} IS NULL OR {amount} = 0 THEN '{ENCODED_ZERO}'
        WHEN {in_whole_cents(amount)} THEN concat(
            trim(LEADING '-0' FROM substring_index({amount_str}, '.', 1)),
            substring({amount_str}, -2, 1),
            substring(IF({amount} > 0, '{POSITIVE_DIGITS}', '{NEGATIVE_DIGITS}'), int(substring({amount_str}, -1)) + 1, 1))
        END"""


def decode_overpunch(text: str) -> str:
    """Decode an amount written by `encode_overpunch`. Malformed input yields null."""
    sign_chars = POSITIVE_DIGITS + NEGATIVE_DIGITS
    cents = f"try_cast(translate({text}, '{sign_chars}', '{'0123456789' * 2}') AS decimal(27,0))"
    multiplier = f"IF(contains('{NEGATIVE_DIGITS}', right({text}, 1)), -0.01, 0.01)"
    return cast_to_total_type(
        rf"CASE WHEN {text} RLIKE r'\A[0-9]+[{sign_chars}]\z' THEN {cents} * {multiplier} END"
    )
