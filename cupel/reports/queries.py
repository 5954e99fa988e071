"""Predefined reports over a directory of raw Parquet tables, which are cleansed on read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.conventions import REPORTING_DATE
from cupel.plans.silver import refresh_table
from cupel.plans.views import Views
from cupel.reports import customers, estimates, products, restatements, sales
from cupel.schemas import PRODUCTS, SALES
from cupel.sources.tables import RawTables
from cupel.sources.warehouse import Warehouse


def customer_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return orders, spend and recency per customer, including customers with no orders."""
    views = Views.of_folder(spark, data_dir, as_of)
    return customers.customer_totals(views.sales_lines(), views.dim_customers(), as_of)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Views.of_folder(spark, data_dir).sales_lines(), as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(Views.of_folder(spark, data_dir).sales_lines())


def customer_rolling_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of new, daily, 30-day and 365-day active buyers for each sales day."""
    return customers.rolling_active_buyers(
        Views.of_folder(spark, data_dir).sales_lines()
    )


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue, buyers and rank within category for each current product."""
    views = Views.of_folder(spark, data_dir)
    return products.product_totals(views.sales_lines(), views.dim_products())


def product_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly product margins, using the cost effective on each order date."""
    views = Views.of_folder(spark, data_dir)
    return products.yearly_margins(views.sales_lines(), views.silver(PRODUCTS))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.abc_classes(Views.of_folder(spark, data_dir).sales_lines())


def product_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's yearly revenue, year-over-year growth and average yearly revenue."""
    return products.yearly_change(Views.of_folder(spark, data_dir).sales_lines())


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and year."""
    views = Views.of_folder(spark, data_dir)
    return products.top_products(views.sales_lines(), views.dim_customers())


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category, subcategory and product line, with subtotals."""
    views = Views.of_folder(spark, data_dir)
    return products.category_rollup(views.sales_lines(), views.dim_products())


def sales_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with a running total and month-over-month and year-over-year change."""
    return sales.monthly_trend(Views.of_folder(spark, data_dir).sales_lines())


def sales_monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each daily extract made to previously reported monthly totals."""
    warehouse = Warehouse.scratch(spark)
    raw = RawTables(spark, data_dir)
    refresh_table(warehouse.silver, SALES, raw.bronze(SALES))
    restatements.initialize_monthly_totals(warehouse)
    restatements.apply_sales_extracts(warehouse, raw.daily_extracts(SALES))
    return warehouse.gold.scan(restatements.RESTATEMENTS)


def sales_daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category with 7- and 28-day moving averages and a YTD total."""
    views = Views.of_folder(spark, data_dir)
    return sales.daily_moving_average(views.sales_lines(), views.dim_products())


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sales cube over country, gender and birth decade, with all subtotals."""
    views = Views.of_folder(spark, data_dir)
    return sales.demographic_cube(views.sales_lines(), views.dim_customers())


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping lead times and late shipments by country and order month."""
    views = Views.of_folder(spark, data_dir)
    return sales.shipping_times(views.sales_lines(), views.dim_customers())


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and amount of lines ordered but not yet shipped."""
    return sales.backlog(Views.of_folder(spark, data_dir).sales_lines())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month, quarter, year and overall from stored monthly sketches."""
    gold = Warehouse.scratch(spark).gold
    lines = Views.of_folder(spark, data_dir).sales_lines()
    gold.full_refresh(estimates.SKETCH_TABLE, estimates.monthly_buyer_sketches(lines))
    return estimates.active_customers(gold.scan(estimates.SKETCH_TABLE))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and upper percentiles of order value for each year."""
    return estimates.order_value_quantiles(
        Views.of_folder(spark, data_dir).sales_lines()
    )
