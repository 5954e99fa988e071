"""Data quality operators that find or drop invalid rows. They work on any layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, trim

from cupel.conventions import CleansingMode
from cupel.functions.columns import any_of
from cupel.functions.measures import date_or_today
from cupel.functions.text import fold, has_leading_space, unpadded_length


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(~any_of(col(key).isNull() for key in keys))


def drop_null_results(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`drop_null_keys`, but for expensive computed columns such as parsed dates.

    A plain filter would be pushed down and evaluate each expression a second time.
    """
    other_columns = [name for name in df.columns if name not in columns]
    computed_df = df.select(*other_columns, inline(array(struct(*columns))))
    return drop_null_keys(computed_df, columns).select(*df.columns)


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key that is duplicated or contains a null, with its ``row_count``."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.filter(
        (col("row_count") > 1) | any_of(col(key).isNull() for key in keys)
    )


def find_untrimmed(
    df: DataFrame, column: str, *, mode: CleansingMode = CleansingMode.EXACT
) -> DataFrame:
    """Return rows whose value has leading spaces. Corrected mode also detects trailing spaces."""
    if CleansingMode(mode) is CleansingMode.CORRECTED:
        return df.filter(col(column) != trim(column))
    return df.filter(has_leading_space(column))


def find_by_suffix(df: DataFrame, column: str, suffix: str) -> DataFrame:
    """Return rows whose value ends in the literal ``suffix``, ignoring case and trailing spaces."""
    return df.filter(fold(column).endswith(fold(lit(suffix))))


def find_out_of_range(
    df: DataFrame, column: str, min_date: date, as_of: date | None = None
) -> DataFrame:
    """Return rows dated before ``min_date`` or after ``as_of``, which defaults to today."""
    return df.filter(~col(column).between(min_date, date_or_today(as_of)))


def find_length_mismatches(
    df: DataFrame, column: str, expected_length: int
) -> DataFrame:
    """Return values whose unpadded length is not ``expected_length``, with their ``length_``."""
    lengths_df = df.select(column, unpadded_length(column).alias("length_"))
    return lengths_df.filter(col("length_") != expected_length)
