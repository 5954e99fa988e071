"""Materialize reports as gold tables for dashboards and users who do not run Spark jobs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.plans.audit import Counts, LoadStep, run_audited_load, write_with_counts
from cupel.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_TABLES
from cupel.reports import baskets, customers, products, sales
from cupel.schemas import PRODUCTS
from cupel.sources.warehouse import Warehouse


class StarSchema(NamedTuple):
    """Input tables and as-of date for the reports."""

    lines: DataFrame
    customers: DataFrame
    products: DataFrame
    product_versions: DataFrame
    as_of: date | None


MARTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "customer_report": lambda s: customers.customer_totals(
        s.lines, s.customers, s.as_of
    ),
    "customer_rfm_scores": lambda s: customers.rfm_scores(s.lines, s.as_of),
    "customer_cohort_retention": lambda s: customers.cohort_retention(s.lines),
    "customer_rolling_active": lambda s: customers.rolling_active_buyers(s.lines),
    "product_report": lambda s: products.product_totals(s.lines, s.products),
    "product_margin_as_of": lambda s: products.yearly_margins(
        s.lines, s.product_versions
    ),
    "product_abc_classes": lambda s: products.abc_classes(s.lines),
    "product_yearly_change": lambda s: products.yearly_change(s.lines),
    "product_basket_pairs": lambda s: baskets.basket_pairs(s.lines),
    "top_products_by_country": lambda s: products.top_products(s.lines, s.customers),
    "category_sales_rollup": lambda s: products.category_rollup(s.lines, s.products),
    "sales_monthly_trend": lambda s: sales.monthly_trend(s.lines),
    "sales_daily_moving_average": lambda s: sales.daily_moving_average(
        s.lines, s.products
    ),
    "sales_by_demographics": lambda s: sales.demographic_cube(s.lines, s.customers),
    "shipping_performance": lambda s: sales.shipping_times(s.lines, s.customers),
    "open_order_backlog": lambda s: sales.backlog(s.lines),
}


def load_marts(
    warehouse: Warehouse,
    mart_names: Sequence[str] = tuple(MARTS),
    as_of: date | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Build the selected :data:`MARTS` from the stored star schema and return the audit rows.

    Each mart replaces the gold table of the same name only after it is fully written.
    """
    gold = warehouse.gold

    def publish_mart(name: str) -> Counts:
        gold_dfs = map(gold.scan, (FACT_SALES, DIM_CUSTOMERS, DIM_PRODUCTS))
        star = StarSchema(*gold_dfs, warehouse.silver.scan(PRODUCTS.name), as_of)
        return write_with_counts(MARTS[name](star), partial(gold.publish, name))

    input_versions = (
        f"{gold.versions(*GOLD_TABLES)} {warehouse.silver.versions(PRODUCTS.name)}"
    )
    steps = [
        LoadStep(name, partial(publish_mart, name), input_versions)
        for name in mart_names
    ]
    return run_audited_load(
        gold, steps, f"star schema as of {as_of or 'today'}", resume
    )
