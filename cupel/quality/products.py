"""Data quality checks for raw product versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff

from cupel.functions.columns import first_match
from cupel.operators.versions import with_next_start
from cupel.plans.rules import PRODUCT_VERSION_TIEBREAKERS, product_business_key


def find_interval_errors(products: DataFrame) -> DataFrame:
    """Find versions with a null start, reversed dates, or an overlap or gap with the next one."""
    start = col("prd_start_dt")
    end = col("prd_end_dt")
    next_start = col("next_start_dt")
    error = first_match(
        [
            (start.isNull(), "no_start"),
            (end < start, "ends_before_start"),
            (coalesce(end, next_start) >= next_start, "overlap"),
            (datediff(next_start, end) > 1, "gap"),
        ]
    )
    versions = with_next_start(
        products,
        product_business_key(),
        "prd_start_dt",
        PRODUCT_VERSION_TIEBREAKERS,
        into="next_start_dt",
    )
    classified = versions.select(
        "prd_id", "prd_key", start, end, next_start, error.alias("fault")
    )
    return classified.filter(col("fault").isNotNull())
