"""Independent reference SQL for cross-checking query results with DuckDB.

Each statement is a file in the ``sql`` directory next to the query's code and reads the raw tables
as views. A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named SQL statement exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement, expanding its includes recursively."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})",
        _SQL_FILES[name].read_text("utf-8"),
    )
