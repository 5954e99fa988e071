"""Sales trends and fulfilment. ``lines`` is the sales fact table; other inputs are dimensions.

Lines are pre-aggregated by day or month, so the date range bounds the size of time series windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    trunc,
    unix_date,
    when,
    year,
)

from cupel.conventions import NOT_AVAILABLE
from cupel.functions.columns import with_pushdown_barrier
from cupel.functions.measures import month_index, integer_divide, total
from cupel.operators.checks import drop_null_keys
from cupel.operators.joins import LookupTable
from cupel.operators.shaping import union_all
from cupel.plans.star import filter_dated_lines, with_dimension_attributes


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly sales with a running total and month-over-month and year-over-year change."""
    monthly_sales = (
        filter_dated_lines(lines)
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            count_distinct("order_number").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            total("quantity").alias("quantity"),
            total("amount").alias("amount"),
        )
    )
    month_window = Window.orderBy(month_index("order_month"))

    def change_over(months: int) -> Column:
        return col("amount") - F.sum("amount").over(
            month_window.rangeBetween(-months, -months)
        )

    running_total = F.sum("amount").over(month_window)
    return monthly_sales.withColumns(
        {
            "running_amount": running_total,
            "month_change": change_over(1),
            "year_change": change_over(12),
        }
    )


def daily_moving_average(
    lines: DataFrame, products: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily sales per category with moving averages and a year-to-date total.

    ``window_days`` gives the length of each moving average in calendar days.
    """
    daily_sales = (
        with_dimension_attributes(
            filter_dated_lines(lines), products, "product_number", "category"
        )
        .groupBy("category", "order_date")
        .agg(total("amount").alias("amount"))
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    averages = {
        f"avg_{days}d": F.sum("amount").over(category_window.rangeBetween(1 - days, 0))
        / days
        for days in window_days
    }
    ytd_window = Window.partitionBy("category", year("order_date")).orderBy(
        "order_date"
    )
    return daily_sales.withColumns(averages).withColumn(
        "ytd_amount", F.sum("amount").over(ytd_window)
    )


def demographic_cube(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a sales cube over country, gender and birth decade, with exact distinct counts.

    A plain cube would expand each line for all eight grouping sets and again for each distinct
    count. Every customer and nearly every order belongs to a single cell, so their counts are
    additive. Only orders that span several cells need a distinct count per grouping set.
    """
    cube_cols = ["country", "gender", "birth_decade"]
    decade = (
        (integer_divide(year("birth_date"), 10) * 10)
        .cast("string")
        .alias("birth_decade")
    )
    lookup = LookupTable(
        customers.select("customer_id", "country", "gender", decade), "customer_id"
    )

    def with_demographics(df: DataFrame) -> DataFrame:
        return lookup.join(df, like=lines).fillna(NOT_AVAILABLE, cube_cols)

    customer_totals = lines.groupBy("customer_id").agg(
        count("*").alias("line_count"), F.sum("amount").alias("amount")
    )
    additive_totals = (
        with_demographics(customer_totals)
        .groupBy(*cube_cols)
        .agg(
            F.sum("line_count").alias("line_count"),
            count("customer_id").alias("customers"),
            F.sum("amount").alias("amount"),
        )
    )

    order_cells = with_demographics(drop_null_keys(lines, ["order_number"])).select(
        "order_number", *cube_cols
    )
    is_split = count("*").over(Window.partitionBy("order_number")) > 1
    order_counts = (
        order_cells.distinct()
        .withColumn("split_order", when(is_split, col("order_number")))
        .groupBy(*cube_cols, "split_order")
        .agg(count_if(isnull("split_order")).alias("whole_orders"))
    )
    return (
        union_all([additive_totals, order_counts])
        .cube(*cube_cols)
        .agg(
            total("line_count").alias("line_count"),
            total("customers").alias("customers"),
            (total("whole_orders") + count_distinct("split_order")).alias("orders"),
            total("amount").alias("amount"),
        )
    )


def shipping_times(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Count shipped and late lines by country and order month, with mean and p90 lead time."""
    days = datediff("ship_date", "order_date")
    lead_time = col("wait")
    line_count = col("lines")
    lead_time_histogram = (
        with_dimension_attributes(
            filter_dated_lines(lines), customers, "customer_id", "country"
        )
        .groupBy(
            "country",
            trunc("order_date", "month").alias("order_month"),
            when(days >= 0, days).alias("wait"),
        )
        .agg(
            count("*").alias("lines"),
            count_if((days >= 0) & (col("ship_date") > col("due_date"))).alias("late"),
        )
    )
    shipped = when(lead_time.isNotNull(), line_count)
    window = Window.partitionBy("country", "order_month")
    reaches_p90 = (
        F.sum(shipped).over(window.orderBy(lead_time)) * 10
        >= F.sum(shipped).over(window) * 9
    )
    return (
        lead_time_histogram.withColumn("covers_most", reaches_p90)
        .groupBy("country", "order_month")
        .agg(
            F.sum(line_count).alias("line_count"),
            total(shipped).alias("shipped_lines"),
            F.sum("late").alias("late_lines"),
            (F.sum(lead_time * line_count) / F.sum(shipped)).alias("avg_days"),
            F.min(when(col("covers_most"), lead_time)).alias("p90_days"),
        )
    )


def backlog(lines: DataFrame) -> DataFrame:
    """Count lines ordered and shipped per day, with the end-of-day open line count and amount."""
    totals_by_dates = lines.groupBy("order_date", "ship_date").agg(
        count("*").alias("lines"), total("amount").alias("amount")
    )
    # A filter on the grouping columns would be pushed below the aggregation and re-parse the lines.
    has_valid_dates = coalesce("ship_date", "order_date") >= col("order_date")
    events = (
        totals_by_dates.withColumn(
            "is_plausible", with_pushdown_barrier(has_valid_dates)
        )
        .filter("is_plausible")
        .unpivot(
            ["lines", "amount"], ["order_date", "ship_date"], "event", "calendar_date"
        )
    )
    is_order_event = col("event") == "order_date"
    daily_totals = (
        drop_null_keys(events, ["calendar_date"])
        .groupBy("calendar_date")
        .agg(
            total(when(is_order_event, col("lines"))).alias("ordered_lines"),
            total(when(~is_order_event, col("lines"))).alias("shipped_lines"),
            F.sum(when(is_order_event, 1).otherwise(-1) * col("amount")).alias(
                "net_amount"
            ),
        )
    )
    window = Window.orderBy("calendar_date")
    return daily_totals.select(
        "calendar_date",
        "ordered_lines",
        "shipped_lines",
        F.sum(col("ordered_lines") - col("shipped_lines"))
        .over(window)
        .alias("open_lines"),
        F.sum("net_amount").over(window).alias("open_amount"),
    )
