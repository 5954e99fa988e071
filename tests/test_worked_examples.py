"""Tests that compare query output with hand-calculated results on a small synthetic dataset."""

from datetime import date
from functools import partial

import pytest

from cupel.queries import discover_queries
from cupel.sources.parallel import run_in_parallel
from tests.compare import assert_same_rows
from tests.odd_tables import write_tables

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
BORN = date(1985, 5, 5)

TABLES = {
    "crm_cust_info": [
        (1, "K1", " Ann", "Lee", "M", "F", date(2020, 1, 1)),
        (1, "K1", "Ann", "Roe", "S", "F", date(2021, 1, 1)),
        (2, "K1", "Anna", None, None, None, date(2022, 1, 1)),
        (3, "K3", " Bo", "Ek", "M", "M", date(2020, 1, 1)),
        (None,) * 7,
    ],
    "crm_prd_info": [
        (7, "AB-CD-P", "Cap", "5", "T", date(2020, 1, 1), date(2019, 1, 1)),
        (8, "AB-CD-P", "Cap", "6", "T", date(2022, 1, 1), None),
        (9, "AB-EF-Q", "Tent", "9", "R", date(2020, 1, 1), None),
    ],
    "crm_sales_details": [
        ("W1", "P", 1, "20240105", "20240107", "20240110", "20", "2", "10"),
        ("W1", "Q", 1, "20240105", "20240115", "20240110", "99", "1", "30"),
        ("W2", "P", 3, "20240120", "0", "20240130", None, "1", "10"),
        *[("W3", "P", 1, "20240301", "20240229", "20240310", "12.50", "1", "10")] * 2,
        ("W4", "Z", 9, "0", "0", "0", "-5", None, "4"),
    ],
    "erp_cust_az12": [("NASK1", BORN, "F"), ("K3", date(1900, 1, 1), "M")],
    "erp_loc_a101": [("K-1", "France"), ("K-3", "Canada"), ("K-3", "Canada")],
    "erp_px_cat_g1v2": [
        ("AB_CD", "Gear", "Caps", "No"),
        ("AB_EF", "Gear", "Tents", "Yes"),
        ("ZZ_ZZ", " Idle", "Idle", "No"),
    ],
    "extract_lines": [
        (delivery_no, "cust_info.csv", line_no, text)
        for delivery_no, texts in {
            1: ["1,K1, Ann,Lee,M,F,", "2,K2,Bo,Ek,S,M,", "3,K3,Cy,Ng,S,M,"],
            4: ["1,K1,Ann,Lee,m,F,\r", "2,K2,Bo,,M,M,", "5,K5,Di,Oz,S,F,"],
        }.items()
        for line_no, text in enumerate(texts, start=2)
    ],
}

# Maps each query name to (filter predicate, expected rows).
EXPECTED = {
    "silver_load_restart": (
        "step IN (2, 3, 4)",
        [
            (1, 2, "crm_prd_info", "loaded", 3, None),
            (1, 3, "crm_sales_details", "failed", 0, 2),
            (1, 4, "erp_cust_az12", "skipped", 0, None),
            (2, 2, "crm_prd_info", "kept", 3, None),
            (2, 3, "crm_sales_details", "loaded", 6, None),
            (2, 4, "erp_cust_az12", "loaded", 2, None),
        ],
    ),
    "quality_gate": (
        "NOT passed",
        [
            ("bronze", "null_key", "cst_id", 5, 1, False),
            ("bronze", "repeated_key", "cst_id", 5, 2, False),
            ("bronze", "untrimmed", "cst_firstname", 5, 2, False),
            ("bronze", "untrimmed", "cat", 3, 1, False),
            ("bronze", "date_range", "bdate", 2, 1, False),
            ("bronze", "key_length", "cid", 3, 3, False),
            ("bronze", "date_order", "prd_end_dt", 3, 1, False),
            ("bronze", "date_order", "sls_order_dt", 6, 2, False),
            ("bronze", "amount", "sls_sales", 6, 1, False),
            ("silver", "untrimmed", "cat", 3, 1, False),
            ("silver", "key_length", "cid", 3, 3, False),
            ("silver", "date_order", "sls_order_dt", 6, 2, False),
        ],
    ),
    "bronze_silver_reconciliation": (
        "column_name IN ('cst_firstname', 'prd_end_dt', 'sls_sales', 'bdate')",
        [
            ("crm_cust_info", "cst_firstname", 2, 2, 1, 0, 0),
            ("crm_prd_info", "prd_end_dt", 0, 2, 1, 0, 0),
            ("crm_sales_details", "sls_sales", 0, 1, 3, 1, 1),
            ("erp_cust_az12", "bdate", 0, 1, 0, 1, 0),
        ],
    ),
    "check_key_relationships": (
        "true",
        [
            ("sales_customer", 6, 0, 1, 0, 5, 1),
            ("sales_product", 6, 0, 1, 4, 9, 0),
            ("product_category", 3, 0, 0, 0, 3, 1),
            ("customer_demographics", 3, 0, 0, 0, 3, 0),
            ("customer_location", 3, 0, 0, 1, 4, 0),
        ],
    ),
    "delivery_snapshot_diff": (
        "true",
        [
            (4, 2, "changed", "cst_lastname,cst_marital_status"),
            (4, 3, "removed", None),
            (4, 5, "added", None),
        ],
    ),
    "sales_by_demographics": (
        "gender IS NULL AND (country IS NULL OR birth_decade IS NULL)",
        [
            (None, None, None, 6, 3, 4, 80),
            ("France", None, None, 4, 1, 2, 70),
            ("Canada", None, None, 1, 1, 1, 10),
            ("n/a", None, None, 1, 1, 1, 0),
            (None, None, "1980", 4, 1, 2, 70),
            (None, None, "n/a", 2, 2, 2, 10),
        ],
    ),
    "shipping_performance": (
        "true",
        [
            ("France", JANUARY, 2, 2, 1, 6.0, 10),
            ("Canada", JANUARY, 1, 0, 0, None, None),
            ("France", MARCH, 2, 0, 0, None, None),
        ],
    ),
    "category_sales_rollup": (
        "product_line IS NOT NULL OR subcategory IS NULL",
        [
            ("Gear", "Caps", "Touring", 4, 3, 5, 50, 0.625),
            ("Gear", "Tents", "Road", 1, 1, 1, 30, 0.375),
            ("n/a", "n/a", "n/a", 1, 1, 0, 0, 0.0),
            ("Gear", None, None, 5, 3, 6, 80, 1.0),
            ("n/a", None, None, 1, 1, 0, 0, 0.0),
            (None, None, None, 6, 4, 6, 80, 1.0),
        ],
    ),
    "customer_cohort_retention": (
        "true",
        [(JANUARY, 0, 2, 2, 1.0, 60), (JANUARY, 2, 1, 2, 0.5, 20)],
    ),
    "customer_golden_records": (
        "true",
        [
            (
                1,
                2,
                "K1",
                "Anna",
                "Roe",
                "Single",
                "Female",
                BORN,
                "France",
                date(2022, 1, 1),
            )
        ],
    ),
    "sales_repair_bridge": (
        "true",
        [
            (JANUARY, 2, 119, 10, -69, 0, 60),
            (MARCH, 2, 0, 20, 0, 0, 20),
            (None, 1, -5, 0, 0, 5, 0),
        ],
    ),
    "check_orphan_keys": (
        "true",
        [("customers", "9", 1, 0, None, None), ("products", "Z", 1, 0, None, None)],
    ),
    "profile_value_patterns": (
        "column_name = 'sls_sales'",
        [
            ("crm_sales_details", "sls_sales", *pattern_stats)
            for pattern_stats in [
                ("99", 2, "20"),
                ("99.99", 2, "12.50"),
                ("-9", 1, "-5"),
                (None, 1, None),
            ]
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(name: str) -> list:
        return (
            discover_queries()[name](spark, data_dir)
            .filter(EXPECTED[name][0])
            .collect()
        )

    return dict(
        zip(
            EXPECTED,
            run_in_parallel(spark, [partial(run_query, name) for name in EXPECTED]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name][1])


def test_decimal_measures_are_rounded_before_use(spark, tmp_path):
    cases = {
        ("24", "2", "12.50"): ("25.00", "2.00", "12.50"),
        ("20", "3", None): ("20.00", "3.00", "6.67"),
        (None, " 0.5 ", "-0.005"): ("0.01", "0.50", None),
        ("-0.01", "2", "0.004" + "9" * 50): ("0.00", "2.00", "-0.01"),
        ("3e2", ".5", "5."): (None, None, None),
        (None, "999999999.995", "999999999.995"): (
            f"{10**18}.00",
            *[f"{10**9}.00"] * 2,
        ),
    }
    data_dir = write_tables(
        tmp_path, {"crm_sales_details": [(*[None] * 6, *raw) for raw in cases]}
    )
    stored_df = discover_queries()["silver_sales_decimal"](spark, data_dir)
    measure_strings_df = stored_df.selectExpr(
        *(f"string({name})" for name in stored_df.columns[6:])
    )
    assert_same_rows(measure_strings_df, list(cases.values()))
