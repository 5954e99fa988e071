"""Helpers for building expressions as Spark SQL strings.

Every ``Column`` operation is a call into the JVM. The overhead adds up to seconds for expressions
that are repeated for each column of a table, so those are passed as SQL strings instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: int | str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_when(cases: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, falling back to ``default``."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {default} END"


def record(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(f'{value} AS {quoted(name)}' for name, value in fields.items())})"


def explode_records(records: Iterable[str]) -> Column:
    """Explode :func:`record` structs into one row each, with their fields as columns."""
    return expr(f"inline(array({', '.join(records)}))")


def with_codegen_split(expression: str) -> str:
    """Wrap a long ``expression`` so that Spark generates a separate method for it.

    Whole-stage codegen otherwise emits a single method, which the JVM is slow to optimize and does
    not JIT-compile beyond 8,000 bytes. Subexpression elimination extracts an expression that occurs
    twice and still evaluates it once. This works for a projected column, but not inside a filter
    or a conditional branch.
    """
    return f"greatest({expression}, {expression})"
