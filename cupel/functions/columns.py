"""General-purpose helpers for column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` case, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``value``.

    Spark pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. It does not push filters through a generator. Use at most one such
    column per projection.
    """
    return explode(array(value))
