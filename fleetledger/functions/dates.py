"""Strict date string parsers. Anything other than a valid date in years 1 to 9999 yields null."""


def parse_compact_date(text: str) -> str:
    """Parse a yyyyMMdd date of exactly eight ASCII digits."""
    iso_date = f"concat_ws('-', substring({text}, 1, 4), substring({text}, 5, 2), substring({text}, 7, 2))"
    return rf"CASE WHEN {text} RLIKE r'\A(?!0000)[0-9]{{8}}\z' THEN try_cast({iso_date} AS date) END"


def parse_leading_date(text: str) -> str:
    """Parse a leading yyyy-MM-dd date, ignoring any time or other suffix."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast(substring({text}, 1, 10) AS date) END"
