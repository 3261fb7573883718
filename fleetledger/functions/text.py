"""String helpers. They use ASCII rules only, so results do not depend on the locale or Unicode version."""

from string import ascii_lowercase, ascii_uppercase


def extract_fixed_width_field(record: str, start: int, length: int) -> str:
    """Extract and trim a field from a fixed-width record. Blank fields yield null."""
    return f"nullif(trim(substring({record}, {start}, {length})), '')"


def ascii_upper(text: str) -> str:
    """Uppercase a-z and leave all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def clean_identifier(text: str) -> str:
    """Uppercase a manually entered identifier, keeping only ASCII letters and digits."""
    return ascii_upper(f"regexp_replace({text}, '[^A-Za-z0-9]', '')")


def null_safe_concat(*parts: str) -> str:
    """Concatenate the parts, treating null as an empty string."""
    return f"concat_ws('', {', '.join(parts)})"
