"""Tests that physical plans avoid unnecessary shuffles, reads and computation."""

import re

import pytest

from cupel.operators.joins import join_lookup
from cupel.plans.views import Views
from cupel.quality.queries import check_birth_dates
from cupel.queries import discover_queries
from cupel.reports import products
from cupel.reports.queries import customer_rolling_active, top_products_by_country
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from cupel.sources.extracts import get_accepted_rows, read_extract
from tests.compare import get_physical_plan
from tests.deliveries import write_delivery

EXPECTED_SHUFFLES = {
    CUSTOMERS: 1,
    PRODUCTS: 2,
    SALES: 0,
    DEMOGRAPHICS: 0,
    LOCATIONS: 0,
    CATEGORIES: 0,
}


@pytest.mark.parametrize("table", EXPECTED_SHUFFLES, ids=lambda table: table.name)
def test_cleansing_avoids_python_udfs_and_shuffles_only_versioned_tables(
    spark, small_dir, table
):
    plan = get_physical_plan(Views.of_folder(spark, small_dir).silver(table))
    assert plan.count("Exchange") == EXPECTED_SHUFFLES[table]
    assert "Python" not in plan


def test_csv_parsing_splits_each_line_once_without_shuffle(spark, tmp_path):
    plan = get_physical_plan(
        get_accepted_rows(read_extract(spark, write_delivery(tmp_path), SALES), SALES)
    )
    assert (plan.count("split("), plan.count("Exchange")) == (1, 0)


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    customers_df = Views.of_folder(spark, small_dir).silver(CUSTOMERS)
    assert "PushedFilters: [IsNotNull(cst_id)]" in get_physical_plan(customers_df)
    assert "PushedFilters: [Or(LessThan(bdate" in get_physical_plan(
        check_birth_dates(spark, small_dir)
    )


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(customer_rolling_active(spark, small_dir))
    assert "ReadSchema: struct<sls_cust_id:bigint,sls_order_dt:string>" in plan


def test_rollup_preaggregates_before_expand(spark, small_dir, monkeypatch):
    monkeypatch.setattr(products, "checkpoint", lambda df: df)
    views = Views.of_folder(spark, small_dir)
    plan = get_physical_plan(
        products.category_rollup(views.sales_lines(), views.dim_products())
    )
    expand_child = plan.partition("Expand")[2].splitlines()[1]
    assert re.search(
        r"keys=\[category#\d+, subcategory#\d+, product_line#\d+\]", expand_child
    )


def test_lookup_join_detects_hot_keys_from_counts_without_scanning_large_side(
    unassisted,
):
    fail_on_read_df = unassisted.range(1000).selectExpr(
        "bigint(raise_error('read')) AS id"
    )
    counts_df = unassisted.range(500).selectExpr("id", "id AS lines")
    assert "_salt" in get_physical_plan(
        join_lookup(fail_on_read_df, counts_df, "id", counted_by="lines")
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_products_by_country(spark, small_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_silver_reconciliation",
        "check_sales_dates",
        "open_order_backlog",
        "product_margin_as_of",
        "quarantine_triage",
        "rule_change_impact",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = get_physical_plan(discover_queries()[name](session, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
