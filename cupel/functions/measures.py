"""Aggregate, arithmetic and date helpers that follow the warehouse's null and zero handling."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    current_date,
    expr,
    lit,
    month,
    year,
    zeroifnull,
)

from cupel.functions.sql import quoted


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return zeroifnull(F.sum(value))


def null_cells(columns: Iterable[str]) -> Column:
    """Return an aggregate count of the null values across ``columns``."""
    return expr(" + ".join(f"count(*) - count({quoted(name)})" for name in columns))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def widen_integer(value: Column | str) -> Column:
    """Cast an integer to ``decimal(28, 0)`` for sums and products that would overflow a bigint."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(28, 0)")


def month_index(date_col: Column | str) -> Column:
    """Return a date's sequential month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def date_or_today(value: date | None) -> Column:
    """Return ``value`` as a literal column, or the current date if it is ``None``."""
    return current_date() if value is None else lit(value)
