"""Preview draft cleansing rules for comparison with the active rules. Nothing is written.

The draft rules classify ERP values by length, which includes the trailing CR in CRLF files.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.functions.text import fold
from cupel.operators import cleansing
from cupel.operators.cleansing import ShapeRule
from cupel.plans.rules import (
    EARLIEST_BIRTH_DATE,
    ERP_ID_PREFIX,
    GENDERS,
    MARITAL_STATUSES,
)

# The lengths and first letters that the draft rules use to classify each value.
GENDER_SHAPES = (ShapeRule([7], label="Female"), ShapeRule([5], label="Male"))
COUNTRY_SHAPES = (
    ShapeRule([3, 4, 14], "U", "United States"),
    ShapeRule([3, 8], "G", "Germany"),
    ShapeRule([7], "C", "Canada"),
    ShapeRule([7], "F", "France"),
    ShapeRule([10, 15]),
)
FLAG_SHAPES = (ShapeRule([4], label="Yes"),)


def preview_customers(customers: DataFrame) -> DataFrame:
    """Decode raw marital status and gender codes, treating any with a leading space as unknown."""
    decode = partial(cleansing.decode_codes, compared_as=fold)
    return decode(
        decode(customers, "cst_marital_status", MARITAL_STATUSES), "cst_gndr", GENDERS
    )


def preview_demographics(
    demographics: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Cleanse ERP ids and birth dates with the standard rules, and classify gender by length."""
    return (
        demographics.transform(cleansing.strip_key_prefix, "cid", ERP_ID_PREFIX)
        .transform(cleansing.null_out_of_range, "bdate", EARLIEST_BIRTH_DATE, as_of)
        .transform(cleansing.classify_by_shape, "gen", GENDER_SHAPES)
    )


def preview_locations(locations: DataFrame) -> DataFrame:
    """Classify countries by length and first letter, keeping the raw value in ``cntry_old``."""
    return (
        locations.select("cid", col("cntry").alias("cntry_old"), "cntry")
        .transform(cleansing.rewrite_separator, "cid", "-", "")
        .transform(cleansing.classify_by_shape, "cntry", COUNTRY_SHAPES)
    )


def preview_categories(categories: DataFrame) -> DataFrame:
    """Hyphenate category ids and map any four-character maintenance flag to ``Yes``."""
    normalized = cleansing.rewrite_separator(categories, "id", "_", "-", trim=True)
    return cleansing.classify_by_shape(
        normalized, "maintenance", FLAG_SHAPES, default=None
    )
