"""Tests for the cleansing rules and their previews, against hand-computed expected values."""

from datetime import date
from functools import partial

import pytest

from cupel.conventions import CleansingMode
from cupel.plans import rules
from cupel.quality import previews
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    extend_schema,
)

TODAY = date(2026, 1, 1)
NA = "n/a"

exact_demographics = partial(rules.clean_demographics, as_of=TODAY)
corrected_locations = partial(rules.clean_locations, mode=CleansingMode.CORRECTED)
corrected_categories = partial(rules.clean_categories, mode="corrected")

# Each case is ((table, transform, input column, output column), {input value: expected value}).
VALUE_CASES = {
    "names lose spaces only": (
        (CUSTOMERS, rules.tidy_customer_records, "cst_firstname", "cst_firstname"),
        {
            " Ann ": "Ann",
            "Ann\r": "Ann\r",
            "\tAnn\xa0": "\tAnn\xa0",
            "  ": "",
            None: None,
        },
    ),
    "marital status": (
        (
            CUSTOMERS,
            rules.tidy_customer_records,
            "cst_marital_status",
            "cst_marital_status",
        ),
        {" m ": "Married", "S": "Single", "Married": NA, "M\r": NA, None: NA},
    ),
    "category id of a product": (
        (PRODUCTS, rules.clean_products, "prd_key", "prd_cat_id"),
        {"AB-CD-EF-12": "AB-CD", "A-B-CDE": "A-B-C", "AB": "AB", None: None},
    ),
    "number of a product": (
        (PRODUCTS, rules.clean_products, "prd_key", "prd_key_order"),
        {
            "AB-CD-EF-12": "EF-12",
            "AB-CD ": "AB-CD",
            "AB-CD-": "",
            "--X    ": "X  ",
            None: None,
        },
    ),
    "product name": (
        (PRODUCTS, rules.clean_products, "prd_nm", "prd_nm"),
        {"Cap - Red": "Cap-Red", "A -B": "A--B", "A    B": "A-B"}
        | {"A     B": "A--B", "A B  ": "A-B--"},
    ),
    "product cost": (
        (PRODUCTS, rules.clean_products, "prd_cost", "prd_cost"),
        {" 12": 12, "-3": -3, "x": 0, None: 0},
    ),
    "product line": (
        (PRODUCTS, rules.clean_products, "prd_line", "prd_line"),
        {
            "T": "Touring",
            "m ": "Mountain",
            " R": "Road",
            "S": "Other Sales",
            "Z": NA,
            None: NA,
        },
    ),
    "id prefix": (
        (DEMOGRAPHICS, exact_demographics, "cid", "cid"),
        {
            "nasK1": "K1",
            "NASNAS1": "NAS1",
            " NAS1": " NAS1",
            "NAS": "",
            "NAS1     ": "1   ",
        },
    ),
    "birth date": (
        (DEMOGRAPHICS, exact_demographics, "bdate", "bdate"),
        {date(1923, 12, 31): None, date(2026, 1, 2): None}
        | {day: day for day in (date(1924, 1, 1), TODAY, None)},
    ),
    "birth date as of today": (
        (DEMOGRAPHICS, rules.clean_demographics, "bdate", "bdate"),
        {date(2020, 1, 1): date(2020, 1, 1), date(2999, 1, 1): None},
    ),
    "gender spellings": (
        (DEMOGRAPHICS, exact_demographics, "gen", "gen"),
        {"F \r": "Female", "male\r\n": "Male", "\r": NA, "X": NA, None: NA},
    ),
    "location id": (
        (LOCATIONS, rules.clean_locations, "cid", "cid"),
        {"KN-00-1": "KN001", " KN-1": " KN1", None: None},
    ),
    "country by first letter": (
        (LOCATIONS, rules.clean_locations, "cntry", "cntry"),
        {"United Kingdom\r": "United States", "greece": "Germany"}
        | {"China": "Canada", "Fiji": "France"}
        | {
            "DE\r": NA,
            "Spain\r": NA,
            " US": NA,
            "Australia\r": "Australia\r",
            None: NA,
        },
    ),
    "country by alias": (
        (LOCATIONS, corrected_locations, "cntry", "cntry"),
        {
            " usa\r": "United States",
            "de": "Germany",
            "UK \r": "UK",
            "canada": "canada",
            "\r": NA,
        },
    ),
    "category id": (
        (CATEGORIES, rules.clean_categories, "id", "id"),
        {" ab_CD ": "ab-CD", None: None},
    ),
    "flag by text or length": (
        (CATEGORIES, rules.clean_categories, "maintenance", "maintenance"),
        {"yes": "Yes", "No ": "No", "No\r": "Yes", " No": "Yes"}
        | {"Yes\r": NA, "Y\r": "No", None: NA},
    ),
    "flag by text": (
        (CATEGORIES, corrected_categories, "maintenance", "maintenance"),
        {"No\r": "No", " yes\r\n": "Yes", "Y": NA, "n/a": NA, None: NA},
    ),
    "draft marital status": (
        (
            CUSTOMERS,
            previews.preview_customers,
            "cst_marital_status",
            "cst_marital_status",
        ),
        {"M": "Married", "s ": "Single", " M": NA, None: NA},
    ),
    "draft gender": (
        (DEMOGRAPHICS, previews.preview_demographics, "gen", "gen"),
        {
            "Female\r": "Female",
            "Male\r": "Male",
            "Female": NA,
            "M\r": NA,
            "Unknown": "Female",
        },
    ),
    "draft country": (
        (LOCATIONS, previews.preview_locations, "cntry", "cntry"),
        {
            "US\r": "United States",
            "US": NA,
            "United Kingdom": "United States",
            "DE\r": NA,
            None: NA,
        }
        | {"Germany\r": "Germany", "canada\r": "Canada", "Australia\r": "Australia\r"},
    ),
    "draft flag": (
        (CATEGORIES, previews.preview_categories, "maintenance", "maintenance"),
        {"Yes\r": "Yes", "No\r": "No\r", "Nope": "Yes", None: None},
    ),
}

# Maps raw (amount, quantity, price) to the expected (amount, price) in exact and corrected mode.
REPAIR_CASES = {
    (20, 2, 10): ((20, 10), (20, 10)),
    (None, 2, 10): ((20, 10), (20, 10)),
    (-20, 2, 10): ((20, 10), (20, 10)),
    (25, 2, 10): ((20, 10), (20, 10)),
    (20, 2, None): ((20, 10), (20, 10)),
    (30, 2, -10): ((20, 15), (20, 10)),
    (20, 2, 0): ((0, 10), (20, 10)),
    (-20, 2, -10): ((20, -10), (20, 10)),
    (None, 2, -10): ((20, None), (20, 10)),
    (7, 2, None): ((7, 3), (7, 3)),
    (-7, 2, None): ((None, -3), (None, None)),
    (20, 0, None): ((20, None), (20, None)),
    (20, 0, 10): ((0, 10), (0, 10)),
    (20, None, 10): ((20, 10), (20, 10)),
    (None, 2, None): ((None, None), (None, None)),
    (1, 999_999_999, 999_999_999): ((999_999_999**2, 999_999_999),) * 2,
}


@pytest.mark.parametrize("case", VALUE_CASES)
def test_cleansing_produces_expected_values(frame, case):
    (table, transform, input_col, output_col), expected = VALUE_CASES[case]
    rows = [
        (*(v if name == input_col else None for name in table.bronze.names), v)
        for v in expected
    ]
    cleansed_df = transform(
        frame(rows, extend_schema(table.bronze, given=table.bronze[input_col].dataType))
    )
    raw_col = "cntry_old" if "cntry_old" in cleansed_df.columns else "given"
    assert dict(cleansed_df.select(raw_col, output_col).collect()) == expected


@pytest.mark.parametrize(("position", "mode"), list(enumerate(CleansingMode)))
def test_amount_and_price_are_repaired_from_each_others_raw_value(
    frame, position, mode
):
    rows = [
        (
            str(raw),
            *[None] * 5,
            *(None if number is None else str(number) for number in raw),
        )
        for raw in REPAIR_CASES
    ]
    cleansed_rows = rules.clean_sales(frame(rows, SALES.bronze), mode=mode).collect()
    actual = {row.sls_ord_num: (row.sls_sales, row.sls_price) for row in cleansed_rows}
    assert actual == {
        str(raw): expected[position] for raw, expected in REPAIR_CASES.items()
    }


def test_unknown_mode_raises_value_error(frame):
    with pytest.raises(ValueError, match="lenient"):
        rules.clean_sales(frame([], SALES.bronze), mode="lenient")
