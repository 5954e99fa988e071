"""Row-level cleansing. Each operator is a single projection, and other columns pass through."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from cupel.conventions import NOT_AVAILABLE, CleansingMode
from cupel.functions.columns import first_match
from cupel.functions.measures import date_or_today, integer_divide
from cupel.functions.parsing import compact_date, decimal_number, whole_number
from cupel.functions.sql import with_codegen_split, quoted
from cupel.functions.text import (
    normalize,
    starts_with,
    unpadded_length,
    remove_line_breaks,
)


class ShapeRule(NamedTuple):
    """Maps values matching ``lengths`` and ``prefix`` to ``label``, or keeps them if it is None."""

    lengths: Collection[int]
    prefix: str = ""
    label: str | None = None


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs, CR and non-breaking spaces are preserved."""
    return df.withColumns({name: F.trim(name) for name in columns})


def strip_line_breaks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove every CR and LF."""
    return df.withColumns({name: remove_line_breaks(name) for name in columns})


def decode_codes(
    df: DataFrame,
    column: str,
    labels: Mapping[str, str],
    default: str = NOT_AVAILABLE,
    compared_as: Callable[[str], Column] = normalize,
) -> DataFrame:
    """Map uppercase codes to their ``labels``; null and unknown codes get ``default``."""
    code = compared_as(column)
    cases = ((code == known_code, label) for known_code, label in labels.items())
    return df.withColumn(column, first_match(cases, default))


def decode_synonyms(
    df: DataFrame,
    column: str,
    synonyms: Mapping[str, Sequence[str]],
    default: str = NOT_AVAILABLE,
) -> DataFrame:
    """Map each uppercase synonym to its canonical label, ignoring line breaks."""
    labels = {
        variant: label for label, variants in synonyms.items() for variant in variants
    }
    return decode_codes(strip_line_breaks(df, [column]), column, labels, default)


def resolve_aliases(
    df: DataFrame, column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Clean names and resolve full-string alias matches. Blank names become ``NOT_AVAILABLE``."""
    name = F.trim(remove_line_breaks(column))
    cases = [(upper(name) == alias, canonical) for alias, canonical in aliases.items()]
    return df.withColumn(
        column, first_match([*cases, (name != "", name)], NOT_AVAILABLE)
    )


def classify_by_prefix(
    df: DataFrame, column: str, labels: Mapping[str, str], max_code_length: int = 5
) -> DataFrame:
    """Label values by prefix. Unmatched values are kept if longer than ``max_code_length``."""
    cases = [(starts_with(column, prefix), label) for prefix, label in labels.items()]
    is_name = length(F.trim(remove_line_breaks(column))) > max_code_length
    return df.withColumn(
        column, first_match([*cases, (is_name, col(column))], NOT_AVAILABLE)
    )


def classify_by_shape(
    df: DataFrame,
    column: str,
    rules: Sequence[ShapeRule],
    default: str | None = NOT_AVAILABLE,
) -> DataFrame:
    """Apply the first matching rule. Other values get ``default``, or are kept if it is None."""
    text = col(column)
    cases = (
        (
            unpadded_length(text).isin(*rule.lengths) & starts_with(text, rule.prefix),
            text if rule.label is None else rule.label,
        )
        for rule in rules
    )
    return df.withColumn(
        column, first_match(cases, text if default is None else default)
    )


def normalize_flag(
    df: DataFrame, column: str, *, mode: CleansingMode = CleansingMode.EXACT
) -> DataFrame:
    """Normalize a flag to ``Yes``, ``No`` or ``NOT_AVAILABLE``.

    Exact mode also matches any value with the same length as a label, so ``No`` with a CR
    becomes ``Yes``. Corrected mode strips line breaks and matches on the text only.
    """

    def matches_label(label: str) -> Column:
        if CleansingMode(mode) is CleansingMode.CORRECTED:
            return normalize(remove_line_breaks(column)) == label.upper()
        return (normalize(column) == label.upper()) | (
            unpadded_length(column) == len(label)
        )

    cases = ((matches_label(label), label) for label in ("Yes", "No"))
    return df.withColumn(column, first_match(cases, NOT_AVAILABLE))


def split_compound_key(
    df: DataFrame,
    column: str,
    head: str,
    tail: str,
    width: int = 5,
    separator: str = "-",
) -> DataFrame:
    """Extract a key's first ``width`` characters into ``head`` and its suffix into ``tail``.

    The suffix is everything after the second separator, or the whole key if there is none. It is
    truncated to the unpadded length of the key.
    """
    suffix = coalesce(get(split(column, re.escape(separator), 3), 2), col(column))
    return df.withColumns(
        {head: substring(column, 1, width), tail: left(suffix, unpadded_length(column))}
    )


def strip_key_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Strip ``prefix`` once, ignoring case. Stripped keys keep padding up to the prefix length."""
    key = col(column)
    stripped_key = key.substr(lit(len(prefix) + 1), unpadded_length(key))
    return df.withColumn(
        column, when(starts_with(key, prefix), stripped_key).otherwise(key)
    )


def rewrite_separator(
    df: DataFrame, column: str, old: str, new: str, trim: bool = False
) -> DataFrame:
    """Replace every ``old`` in a key with ``new``, trimming the key first if ``trim`` is set."""
    key = F.trim(column) if trim else col(column)
    return df.withColumn(column, replace(key, lit(old), lit(new)))


def hyphenate(df: DataFrame, column: str) -> DataFrame:
    """Replace spaces with hyphens.

    If a value has at least two non-trailing spaces, each run of hyphens is then collapsed to a
    quarter of its length, rounded up, so ``Cap - Red`` becomes ``Cap-Red``.
    """
    collapsed = regexp_replace(column, "[ -]{1,4}", "-")
    replaced = replace(column, lit(" "), lit("-"))
    has_multiple_spaces = rtrim(column).rlike(" [^ ]* ")
    return df.withColumn(
        column, when(has_multiple_spaces, collapsed).otherwise(replaced)
    )


def parse_whole_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as bigint; anything but an integer of up to nine digits becomes null."""
    return _parse_columns(df, columns, whole_number)


def parse_decimals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as decimals with scale 2; scientific notation and other formats become null."""
    return _parse_columns(df, columns, decimal_number)


def parse_compact_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``yyyyMMdd`` or ``yyyy-MM-dd`` strings as dates; ``0`` and other values become null."""
    return _parse_columns(df, columns, compact_date)


def fill_default(df: DataFrame, column: str, value: int | str) -> DataFrame:
    """Replace nulls with ``value``."""
    return df.withColumn(column, coalesce(column, lit(value)))


def null_out_of_range(
    df: DataFrame, column: str, min_date: date, as_of: date | None = None
) -> DataFrame:
    """Null out dates before ``min_date`` or after ``as_of``, which defaults to today."""
    value = col(column)
    return df.withColumn(
        column, when(value.between(min_date, date_or_today(as_of)), value)
    )


def repair_amount(
    df: DataFrame,
    amount: str,
    quantity: str,
    price: str,
    *,
    into: str | None = None,
    mode: CleansingMode = CleansingMode.EXACT,
) -> DataFrame:
    """Recompute the amount as ``quantity * abs(price)``, falling back to the original if positive.

    In exact mode a zero price is valid and zeroes the amount. In corrected mode it is treated as
    missing. The result is written to ``into``, which defaults to the amount column.
    """
    unit_price = F.abs(price)
    if CleansingMode(mode) is CleansingMode.CORRECTED:
        unit_price = _positive_or_null(unit_price)
    repaired = coalesce(col(quantity) * unit_price, _positive_or_null(col(amount)))
    return df.withColumn(into or amount, repaired)


def derive_unit_price(
    df: DataFrame,
    amount: str,
    quantity: str,
    price: str,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
) -> DataFrame:
    """Replace a null or non-positive price with ``amount / quantity``.

    Integer division truncates toward zero; decimals are not truncated.
    Corrected mode treats a negative price as a sign error and divides only positive amounts.
    """
    source_price = col(price)
    numerator = col(amount)
    if CleansingMode(mode) is CleansingMode.CORRECTED:
        source_price = F.abs(source_price)
        numerator = _positive_or_null(numerator)
    units = when(col(quantity) != 0, col(quantity))
    is_decimal = isinstance(df.schema[amount].dataType, DecimalType)
    derived_price = (
        numerator / units if is_decimal else integer_divide(numerator, units)
    )
    return df.withColumn(
        price, coalesce(_positive_or_null(source_price), derived_price)
    )


def _parse_columns(
    df: DataFrame, columns: Sequence[str], parser: Callable[[str], str]
) -> DataFrame:
    return df.withColumns(
        {name: expr(with_codegen_split(parser(quoted(name)))) for name in columns}
    )


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)
