"""Reference SQL for validating query results against a second engine (DuckDB).

Each package keeps its statements in a `sql` directory, one file per result. They favor readability
over scalability. A `{{name}}` placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Return the named statement with all placeholders expanded recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"({render_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
