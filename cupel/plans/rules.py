"""Bronze-to-silver cleansing rules. Columns outside the declared schema pass through."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.conventions import MeasureType, CleansingMode
from cupel.functions.text import fold
from cupel.operators import cleansing
from cupel.operators.checks import drop_null_keys
from cupel.operators.versions import close_intervals, get_latest_per_key
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DECIMAL,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
    SourceTable,
)

# Mappings between CRM and ERP source codes and their silver labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
GENDERS = {"F": "Female", "M": "Male"}
PRODUCT_LINES = {"T": "Touring", "M": "Mountain", "R": "Road", "S": "Other Sales"}
GENDER_ALIASES = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_INITIALS = {"U": "United States", "G": "Germany", "C": "Canada", "F": "France"}
COUNTRY_ALIASES = {"US": "United States", "USA": "United States", "DE": "Germany"}

# The prefix on some ERP customer IDs, and the earliest birth date considered valid.
ERP_ID_PREFIX = "NAS"
EARLIEST_BIRTH_DATE = date(1924, 1, 1)

# Breaks ties between versions of a product with the same start date.
PRODUCT_VERSION_TIEBREAKERS = (
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_end_dt",
)


def product_business_key() -> Column:
    """Return the normalized business key shared by all versions of a product."""
    return fold("prd_key")


def get_latest_customer_records(
    customers: DataFrame,
    order_by: Sequence[str] = ("cst_create_date",),
    *,
    rank_as: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest raw record for each customer, dropping rows with a null ID."""
    valid_df = drop_null_keys(customers, ["cst_id"])
    return get_latest_per_key(
        valid_df, ["cst_id"], order_by, rank_as=rank_as, count_as=count_as
    )


def tidy_customer_records(customers: DataFrame) -> DataFrame:
    """Trim the names and spell out marital status and gender."""
    return (
        customers.transform(cleansing.trim_columns, ["cst_firstname", "cst_lastname"])
        .transform(cleansing.decode_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(cleansing.decode_codes, "cst_gndr", GENDERS)
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer and cleanse it. No other table drops rows."""
    return tidy_customer_records(get_latest_customer_records(customers))


def clean_products(products: DataFrame) -> DataFrame:
    """Recompute version end dates, split the key, and cleanse the name, cost and product line."""
    return (
        close_intervals(
            products,
            product_business_key(),
            "prd_start_dt",
            "prd_end_dt",
            PRODUCT_VERSION_TIEBREAKERS,
        )
        .transform(
            cleansing.split_compound_key, "prd_key", "prd_cat_id", "prd_key_order"
        )
        .transform(cleansing.hyphenate, "prd_nm")
        .transform(cleansing.parse_whole_numbers, ["prd_cost"])
        .transform(cleansing.fill_default, "prd_cost", 0)
        .transform(cleansing.decode_codes, "prd_line", PRODUCT_LINES)
    )


def parse_sales(
    sales: DataFrame, measures: MeasureType = MeasureType.WHOLE
) -> DataFrame:
    """Parse the dates and measures of raw sales lines without repairing any values."""
    parsed_df = cleansing.parse_compact_dates(sales, SALES_DATES)
    if MeasureType(measures) is MeasureType.DECIMAL:
        return cleansing.parse_decimals(parsed_df, SALES_MEASURES)
    return cleansing.parse_whole_numbers(parsed_df, SALES_MEASURES)


def clean_sales(
    sales: DataFrame,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
    measures: MeasureType = MeasureType.WHOLE,
) -> DataFrame:
    """Parse dates and measures, then repair amount and price, each from the other's raw value."""
    repaired_df = (
        parse_sales(sales, measures)
        .transform(
            cleansing.repair_amount, *SALES_MEASURES, into="_repaired", mode=mode
        )
        .transform(cleansing.derive_unit_price, *SALES_MEASURES, mode=mode)
        .withColumn("sls_sales", col("_repaired"))
        .drop("_repaired")
    )
    if MeasureType(measures) is MeasureType.DECIMAL:
        return repaired_df.withColumns(
            {name: col(name).cast(DECIMAL) for name in SALES_MEASURES}
        )
    return repaired_df


def clean_demographics(demographics: DataFrame, as_of: date | None = None) -> DataFrame:
    """Strip the ID prefix, set out-of-range birth dates to null and standardize gender."""
    return (
        demographics.transform(cleansing.strip_key_prefix, "cid", ERP_ID_PREFIX)
        .transform(cleansing.null_out_of_range, "bdate", EARLIEST_BIRTH_DATE, as_of)
        .transform(cleansing.decode_synonyms, "gen", GENDER_ALIASES)
    )


def clean_locations(
    locations: DataFrame, *, mode: CleansingMode = CleansingMode.EXACT
) -> DataFrame:
    """Remove hyphens from the ID and standardize the country.

    Exact mode matches on the first letter, which maps the United Kingdom to the United States.
    Corrected mode replaces only full alias matches.
    """
    normalized_df = cleansing.rewrite_separator(locations, "cid", "-", "")
    if CleansingMode(mode) is CleansingMode.CORRECTED:
        return cleansing.resolve_aliases(normalized_df, "cntry", COUNTRY_ALIASES)
    return cleansing.classify_by_prefix(normalized_df, "cntry", COUNTRY_INITIALS)


def clean_categories(
    categories: DataFrame, *, mode: CleansingMode = CleansingMode.EXACT
) -> DataFrame:
    """Normalize the ID to the product key format and standardize the maintenance flag."""
    normalized_df = cleansing.rewrite_separator(categories, "id", "_", "-", trim=True)
    return cleansing.normalize_flag(normalized_df, "maintenance", mode=mode)


def clean_table(
    table: SourceTable,
    bronze: DataFrame,
    as_of: date | None = None,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
    measures: MeasureType = MeasureType.WHOLE,
) -> DataFrame:
    """Apply the rules for ``table`` and return its silver columns in order, then any extras."""
    clean_fn = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: partial(clean_sales, mode=mode, measures=measures),
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: partial(clean_locations, mode=mode),
        CATEGORIES: partial(clean_categories, mode=mode),
    }[table]
    extra_columns = [name for name in bronze.columns if name not in table.silver.names]
    return clean_fn(bronze).select(*table.silver.names, *extra_columns)
