"""Detect outliers among sales lines that pass all data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from cupel.functions.columns import with_pushdown_barrier
from cupel.operators.joins import LookupTable
from cupel.operators.ranking import with_row_numbers
from cupel.plans.star import sales_lines
from cupel.quality.sales import get_valid_lines
from cupel.sources.scratch import checkpoint

# Standard deviation floor per feature, so tiny deviations from a constant value are not flagged.
MIN_STDDEV = {
    "price": 0.05,
    "quantity": 0.25,
    "shipping_time": 0.25,
    "payment_term": 0.25,
}

# Weight, in sales lines, of the pooled variance as a prior for each product's variance.
_PRIOR_LINES = 30


def find_anomalous_lines(raw_sales: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Rank the valid sales lines with an anomaly score of at least ``min_score``.

    The model estimates each product's mean and variance of price, quantity, shipping time and
    payment term on a log scale. A line's ``score`` is its distance in standard deviations from the
    product's other lines, and ``reason`` names the feature that contributes most. A product with
    only one line has no baseline to compare against.
    """
    lines = sales_lines(get_valid_lines(raw_sales))
    features = lines.withColumns(
        {f"x_{feature}": expr for feature, expr in _build_features().items()}
    )
    moments = [
        agg_func(f"x_{feature}").alias(f"{name}_{feature}")
        for feature in MIN_STDDEV
        for name, agg_func in (("n", count), ("mean", avg), ("variance", var_pop))
    ]
    product_stats = LookupTable(
        features.groupBy("product_number").agg(*moments), "product_number"
    )
    pooled = product_stats.table.agg(*map(_pooled_variance, MIN_STDDEV)).first()

    z_scores = {
        f"z_{feature}": _leave_one_out_deviation(feature, pooled[feature] or 0.0)
        for feature in MIN_STDDEV
    }
    score = sqrt(sum(col(z) * col(z) for z in z_scores))
    max_z = greatest(
        *(struct(col(f"z_{f}").alias("z"), lit(f).alias("trait")) for f in MIN_STDDEV)
    )
    anomalies = checkpoint(
        product_stats.join(features)
        .withColumns(z_scores)
        .withColumn("score", with_pushdown_barrier(score))
        .filter(col("score") >= min_score)
        .select(
            *lines.columns,
            F.round("score", 3).alias("score"),
            max_z["trait"].alias("reason"),
        )
    )
    ranked = with_row_numbers(anomalies, [desc("score"), *lines.columns], into="rank")
    return ranked.select("rank", *anomalies.columns)


def _build_features() -> dict[str, Column]:
    return {
        "price": log("price"),
        "quantity": log("quantity"),
        "shipping_time": log1p(datediff("ship_date", "order_date")),
        "payment_term": log1p(datediff("due_date", "order_date")),
    }


def _pooled_variance(trait: str) -> Column:
    n = col(f"n_{trait}")
    sum_squares = F.sum(n * col(f"variance_{trait}"))
    dof = F.sum(greatest(n - 1, lit(0)))
    return try_divide(sum_squares, dof).alias(trait)


def _leave_one_out_deviation(trait: str, pooled_variance: float) -> Column:
    """Return a line's absolute z-score relative to the product's other lines.

    The line is left out because an outlier would otherwise skew the statistics and mask itself.
    """
    x, n, mean, variance = (
        col(f"{name}_{trait}") for name in ("x", "n", "mean", "variance")
    )
    sq_residual = (x - mean) * (x - mean) * try_divide(n, n - 1)
    loo_var = (n * variance - sq_residual + _PRIOR_LINES * pooled_variance) / (
        n - 2 + _PRIOR_LINES
    )
    return zeroifnull(
        sqrt(sq_residual / greatest(loo_var, lit(MIN_STDDEV[trait] ** 2)))
    )
