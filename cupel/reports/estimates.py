"""Low-cost approximate metrics from mergeable sketches. ``lines`` is the sales fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    year,
)

from cupel.functions.measures import total
from cupel.functions.sql import string_literal, record, explode_records
from cupel.operators.checks import drop_null_keys
from cupel.operators.profiling import SKETCH_PRECISION
from cupel.plans.star import filter_dated_lines

SKETCH_TABLE = "monthly_buyer_sketches"

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def monthly_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Compute each month's line count and a HyperLogLog buyer sketch small enough to store."""
    return (
        filter_dated_lines(lines, "customer_id")
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month, quarter, year and overall, using only the sketches."""
    period_starts = {
        grain: f"trunc(order_month, '{grain}')"
        for grain in ("month", "quarter", "year")
    }
    period_starts["all"] = "date(NULL)"
    periods = explode_records(
        record(grain=string_literal(grain), period_start=period_starts[grain])
        for grain in period_starts
    )
    return (
        sketches.select(periods, "line_count", "buyers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
        )
    )


def order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per year, assigning each order by its earliest date."""
    orders = (
        drop_null_keys(lines, ["order_number"])
        .groupBy("order_number")
        .agg(
            year(F.min("order_date")).alias("order_year"),
            total("amount").alias("value"),
        )
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly_df = (
        drop_null_keys(orders, ["order_year"])
        .groupBy("order_year")
        .agg(
            count("*").alias("orders"),
            percentile_approx("value", probabilities, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    exploded_df = yearly_df.select(
        "*", explode(percentile_map).alias("percentile", "order_value")
    )
    return exploded_df.select("order_year", "percentile", "orders", "order_value")
