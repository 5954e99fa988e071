"""Product performance reports. ``lines`` is the sales fact table; other inputs are dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from cupel.functions.columns import first_match
from cupel.functions.measures import total, widen_integer
from cupel.functions.text import fold
from cupel.operators.checks import drop_null_keys, drop_null_results
from cupel.operators.joins import as_of_join, join_lookup
from cupel.operators.ranking import with_running_totals
from cupel.operators.versions import get_latest_per_key
from cupel.plans.star import filter_dated_lines, with_dimension_attributes
from cupel.sources.scratch import checkpoint

# Cumulative revenue percentages. A product gets the first class whose threshold exceeds the
# combined share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and buyers per current product, with its rank and share in its category."""
    product_sales = (
        drop_null_keys(lines, ["product_number"])
        .groupBy("product_number")
        .agg(
            count_distinct("order_number").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    metrics = checkpoint(
        products.select("product_number", "category")
        .join(product_sales, "product_number", "left")
        .fillna(0, ["orders", "customers", "quantity", "amount"])
    )
    # Collapse ties before ranking, so any number of unsold products is one row per category.
    tie_count = col("count")
    amount = col("amount")
    ranked = with_running_totals(
        metrics.groupBy("category", "amount").count(),
        [amount.desc()],
        {"products": tie_count, "amount": amount * tie_count},
        within=["category"],
    )
    category_ranks = ranked.select(
        "category",
        "amount",
        (col("running_products") - tie_count + 1).alias("category_rank"),
        try_divide(amount, "total_amount").alias("category_share"),
    )
    ranked_metrics = join_lookup(metrics, category_ranks, ["category", "amount"])
    return ranked_metrics.select(*metrics.columns, "category_rank", "category_share")


def yearly_margins(lines: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Compute yearly margin per product, using the cost effective on each order date."""
    daily_sales = (
        drop_null_results(lines, ["product_number", "order_date", "quantity", "amount"])
        .groupBy("product_number", "order_date")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
    )
    versions = silver_products.select(
        fold("prd_key_order").alias("product_number"),
        col("prd_start_dt").alias("order_date"),
        "prd_id",
        "prd_cost",
    )
    costs = get_latest_per_key(
        versions, ["product_number", "order_date"], ["prd_id", "prd_cost"]
    )
    has_cost = col("prd_cost").isNotNull()
    return (
        as_of_join(daily_sales, costs.drop("prd_id"), "product_number", "order_date")
        .groupBy("product_number", year("order_date").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(~has_cost, col("lines"))).alias("uncosted_lines"),
            total(when(has_cost, col("amount"))).alias("amount"),
            total(col("quantity") * col("prd_cost")).alias("cost"),
        )
        .withColumn("margin", col("amount") - col("cost"))
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    amount = col("amount")
    revenue = (
        drop_null_keys(lines, ["product_number"])
        .groupBy("product_number")
        .agg(F.sum(amount).alias("amount"))
        .filter(amount > 0)
    )
    ranked = with_running_totals(
        revenue,
        [amount.desc(), "product_number"],
        {"products": lit(1), "amount": amount},
    )
    prior_total = widen_integer(col("running_amount") - amount)
    grand_total = widen_integer("total_amount")
    cases = (
        (prior_total * 100 < grand_total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_number",
        amount,
        col("running_products").alias("position"),
        (col("running_amount") / col("total_amount")).alias("cumulative_share"),
        first_match(cases, "C").alias("abc_class"),
    )


def yearly_change(lines: DataFrame) -> DataFrame:
    """Compute each product's yearly revenue, year-over-year growth and average yearly revenue."""
    yearly_sales = (
        filter_dated_lines(lines, "product_number")
        .groupBy("product_number", year("order_date").alias("order_year"))
        .agg(total("amount").alias("amount"))
    )
    product_window = Window.partitionBy("product_number")
    prior_year_window = product_window.orderBy("order_year").rangeBetween(-1, -1)
    previous = col("previous_amount")
    return (
        yearly_sales.withColumn(
            "previous_amount", F.sum("amount").over(prior_year_window)
        )
        .withColumn("growth", when(previous > 0, (col("amount") - previous) / previous))
        .withColumn("average_amount", avg("amount").over(product_window))
    )


def top_products(lines: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each country and year."""
    dated_lines = filter_dated_lines(lines, "product_number")
    totals = (
        with_dimension_attributes(dated_lines, customers, "customer_id", "country")
        .groupBy("country", year("order_date").alias("order_year"), "product_number")
        .agg(total("amount").alias("amount"), total("quantity").alias("quantity"))
    )
    window = Window.partitionBy("country", "order_year").orderBy(
        desc("amount"), "product_number"
    )
    position = row_number().over(window).alias("position")
    ranked = totals.select(
        "country", "order_year", position, "product_number", "amount", "quantity"
    )
    return ranked.filter(col("position") <= top_n)


def category_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by category, subcategory and product line, with shares of the grand total.

    A rollup with a distinct count would expand every line into four rows. Instead, lines are
    pre-aggregated by order and leaf group, and an order is counted only on its first leaf within
    each group of the hierarchy. This makes the order counts additive.
    """
    levels = ("category", "subcategory", "product_line")
    order_window = Window.partitionBy("order_number").orderBy(*levels)

    def is_first_in_group(depth: int) -> Column:
        key = struct("order_number", *levels[:depth])
        return isnotnull("order_number") & ~key.eqNullSafe(lag(key).over(order_window))

    order_flags = {
        f"orders_{depth}": is_first_in_group(depth).cast("int")
        for depth in range(len(levels), -1, -1)
    }
    leaf_totals = (
        with_dimension_attributes(lines, products, "product_number", *levels)
        .groupBy("order_number", *levels)
        .agg(
            count("*").alias("line_count"),
            *(F.sum(m).alias(m) for m in ("quantity", "amount")),
        )
        .withColumns(order_flags)
        .groupBy(*levels)
        .agg(
            *(
                F.sum(m).alias(m)
                for m in ("line_count", "quantity", "amount", *order_flags)
            )
        )
    )
    totals = checkpoint(
        leaf_totals.rollup(*levels).agg(
            F.sum("line_count").alias("line_count"),
            array(*map(F.sum, order_flags))[bit_count(grouping_id())].alias("orders"),
            total("quantity").alias("quantity"),
            total("amount").alias("amount"),
        )
    )
    grand_total = totals.filter(col("category").isNull()).select("amount").scalar()
    return totals.withColumn("total_share", try_divide("amount", grand_total))
