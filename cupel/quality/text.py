"""Checks for untrimmed spaces and line breaks in raw text, reported by row id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, zeroifnull

from cupel.conventions import CleansingMode
from cupel.functions.text import has_leading_space
from cupel.operators.checks import find_untrimmed
from cupel.operators.cleansing import strip_line_breaks
from cupel.operators.profiling import unpivot_columns
from cupel.schemas import CATEGORIES, CUSTOMERS

# Name and code columns that should have no leading or trailing spaces.
TRIMMED_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"),
    CATEGORIES: ("cat", "subcat"),
}


def find_untrimmed_values(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Find untrimmed values in ``columns`` and flag those with leading spaces."""
    with_id_df = df.withColumn("row_id", col(id_column).cast("string"))
    untrimmed_df = find_untrimmed(
        unpivot_columns(with_id_df, columns, ["row_id"]),
        "value",
        mode=CleansingMode.CORRECTED,
    )
    has_leading = has_leading_space("value").alias("has_leading")
    return untrimmed_df.select("column_name", "row_id", "value", has_leading)


def remove_line_breaks(df: DataFrame, id_column: str, column: str) -> DataFrame:
    """Strip line breaks from each value of ``column`` and count the characters removed."""
    values_df = df.select(
        col(id_column).alias("row_id"), col(column).alias("value"), column
    )
    removed_count = zeroifnull(length(column) - length("value"))
    return strip_line_breaks(values_df, ["value"]).select(
        "row_id", "value", removed_count.alias("removed")
    )
