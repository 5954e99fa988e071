"""Forecast monthly demand per category as a yearly trend with multiplicative seasonality.

All categories are fitted at once using aggregations and window functions over monthly totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    greatest,
    lag,
    lit,
    make_date,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from cupel.functions.measures import total
from cupel.plans.star import filter_dated_lines, with_dimension_attributes
from cupel.sources.scratch import checkpoint

# Units sold at which a category's own seasonality has the same weight as the global seasonality.
_SEASON_PRIOR_UNITS = 3000

# Weight, in recent years of data, of the prior that shrinks a category's level and slope to zero.
_TREND_PRIOR_YEARS = 0.001

_MONTH_KEYS = ["category", "years_ahead", "month_of_year"]


def forecast_demand(
    lines: DataFrame, products: DataFrame, year: int, yearly_decay: float = 0.8
) -> DataFrame:
    """Forecast monthly units in ``year`` for every category with earlier sales.

    The model is fitted on all earlier months. Weights decay by a factor of ``yearly_decay`` per
    year, so placeholder dates such as 1900 have a negligible effect. ``actual_units`` holds the
    observed sales.
    """
    years_ahead = col("years_ahead")
    month = col("month_of_year")
    monthly_units = checkpoint(
        with_dimension_attributes(
            filter_dated_lines(lines), products, "product_number", "category"
        )
        .withColumn("years_ahead", F.year("order_date") - year)
        .withColumn("month_of_year", F.month("order_date"))
        .groupBy(*_MONTH_KEYS)
        .agg(total("quantity").alias("units"))
    )
    history = monthly_units.filter(years_ahead < 0)
    decay = F.pow(yearly_decay, -years_ahead)
    series = (
        _build_calendar(history)
        .join(monthly_units, _MONTH_KEYS, "left")
        .withColumn("known", when(years_ahead < 0, greatest("units", lit(0))))
        .withColumn("weight", decay * col("months_sold") / 12)
    )
    forecast = _with_trend(
        _with_seasonality(series, _compute_global_seasonality(history, decay))
    )
    forecast_units = greatest("yearly_units", lit(0.0)) * col("season")
    return forecast.filter(years_ahead == 0).select(
        "category",
        make_date(lit(year), month, lit(1)).alias("order_month"),
        zeroifnull("units").alias("actual_units"),
        F.round(forecast_units, 3).alias("forecast_units"),
    )


def _build_calendar(history: DataFrame) -> DataFrame:
    """Build a monthly date spine per category for its years with sales and the forecast year.

    A historical year that follows one without sales starts at its ``first_month`` with a sale.
    """
    year = col("years_ahead")
    is_consecutive = (
        lag(year).over(Window.partitionBy("category").orderBy(year)) == year - 1
    )
    active_years = (
        history.groupBy("category", year)
        .agg(
            count("*").alias("months_sold"), F.min("month_of_year").alias("first_month")
        )
        .withColumn(
            "first_month", when(is_consecutive, 1).otherwise(col("first_month"))
        )
    )
    forecast_year = active_years.select("category", lit(0), lit(0), lit(1)).distinct()
    remaining_months = explode(sequence("first_month", lit(12)))
    return active_years.union(forecast_year).withColumn(
        "month_of_year", remaining_months
    )


def _compute_global_seasonality(history: DataFrame, decay: Column) -> list[float]:
    """Return each calendar month's share of yearly units across all categories."""
    totals = history.groupBy("years_ahead", "month_of_year").agg(
        F.sum(greatest("units", lit(0))).alias("units")
    )
    weighted_mean = zeroifnull(try_divide(F.sum(decay * col("units")), F.sum(decay)))
    monthly_means = dict(
        totals.groupBy("month_of_year").agg(weighted_mean + 1).collect()
    )
    fallback = (
        sum(monthly_means.values()) / len(monthly_means) if monthly_means else 1.0
    )
    weights = [monthly_means.get(month, fallback) for month in range(1, 13)]
    return [weight / sum(weights) for weight in weights]


def _with_seasonality(series: DataFrame, global_seasonality: list[float]) -> DataFrame:
    """Add each month's share of its category's yearly units, shrunk toward the global share."""
    full_year_units = F.sum(when(col("first_month") == 1, col("known") * col("weight")))
    month_sum = zeroifnull(
        full_year_units.over(Window.partitionBy("category", "month_of_year"))
    )
    category_sum = zeroifnull(full_year_units.over(Window.partitionBy("category")))
    prior = (
        element_at(lit(global_seasonality), col("month_of_year")) * _SEASON_PRIOR_UNITS
    )
    return series.withColumn(
        "season", (month_sum + prior) / (category_sum + _SEASON_PRIOR_UNITS)
    )


def _with_trend(series: DataFrame) -> DataFrame:
    """Add the forecast year's total units, using weighted linear regression on past years."""
    by_category = Window.partitionBy("category")
    by_year = Window.partitionBy("category", "years_ahead")
    # Dividing by the seasonal share annualises a partial first year.
    levels = series.withColumns(
        {
            "level": F.sum("known").over(by_year) / F.sum("season").over(by_year),
            "weight": col("weight") / count("*").over(by_year),
        }
    )

    def weighted_sum(value: Column | int) -> Column:
        return F.sum(col("weight") * value).over(by_category)

    x, y = col("years_ahead"), col("level")
    sum_w = weighted_sum(1) + _TREND_PRIOR_YEARS
    sum_xx = weighted_sum(x * x) + _TREND_PRIOR_YEARS
    mean_x = zeroifnull(try_divide(weighted_sum(x), weighted_sum(1)))
    slope = (weighted_sum(x * y) - mean_x * weighted_sum(y)) / (
        sum_xx - mean_x * weighted_sum(x)
    )
    return levels.withColumn("yearly_units", weighted_sum(y) / sum_w - slope * mean_x)
