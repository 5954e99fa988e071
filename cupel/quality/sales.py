"""What can be wrong with raw sales lines and the orders they form."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    struct,
    when,
)

from cupel.functions.columns import with_pushdown_barrier
from cupel.functions.parsing import compact_date, whole_number
from cupel.functions.sql import (
    case_when,
    with_codegen_split,
    string_literal,
    record,
    explode_records,
)
from cupel.functions.text import fold
from cupel.operators.checks import drop_null_keys
from cupel.operators.joins import join_lookup
from cupel.operators.ranking import compute_exact_medians
from cupel.operators.sampling import stratified_sample
from cupel.schemas import SALES, SALES_DATES, SALES_KEYS, SALES_MEASURES

# The rules call the value that is read from each raw column by these names.
_DATES = dict(zip(("ordered", "shipped", "due"), SALES_DATES, strict=True))
_MEASURES = dict(zip(("amount", "quantity", "price"), SALES_MEASURES, strict=True))

# A line has each of these faults that applies. The CRM writes 0 for a date it does not know yet.
DATE_ERROR_CONDITIONS = {
    "order_unreadable": "ordered IS NULL AND trim(sls_order_dt) != '0'",
    "ship_unreadable": "shipped IS NULL AND trim(sls_ship_dt) != '0'",
    "due_unreadable": "due IS NULL AND trim(sls_due_dt) != '0'",
    "ship_before_order": "shipped < ordered",
    "due_before_order": "due < ordered",
}

# A line has only the first of these faults that applies.
AMOUNT_ERROR_CONDITIONS = {
    "unreadable": (
        "amount IS NULL AND sls_sales IS NOT NULL"
        " OR quantity IS NULL AND sls_quantity IS NOT NULL"
        " OR price IS NULL AND sls_price IS NOT NULL"
    ),
    "missing": "amount IS NULL OR quantity IS NULL OR price IS NULL",
    "not_positive": "least(amount, quantity, price) <= 0",
    "mismatch": "amount != quantity * price",
}


def find_date_errors(sales: DataFrame) -> DataFrame:
    """One row for each unreadable date, and each ship or due date before the order date."""
    faults = array(
        *(when(expr(holds), fault) for fault, holds in DATE_ERROR_CONDITIONS.items())
    )
    return (
        _with_parsed_values(sales)
        .withColumn(
            "is_faulty",
            with_pushdown_barrier(expr(_any_true_sql(DATE_ERROR_CONDITIONS.values()))),
        )
        .filter("is_faulty")
        .withColumn("fault", explode(faults))
        .filter("fault IS NOT NULL")
        .select("sls_ord_num", "sls_prd_key", *SALES_DATES, "fault")
    )


def find_amount_errors(sales: DataFrame) -> DataFrame:
    """The lines with faulty measures, and the amount that their quantity and price imply."""
    return (
        _with_parsed_values(sales)
        .withColumn("fault", _amount_error_type())
        .filter("fault IS NOT NULL")
        .withColumn("expected_sales", col("quantity") * F.abs("price"))
        .select(
            "sls_ord_num", "sls_prd_key", *SALES_MEASURES, "fault", "expected_sales"
        )
    )


def with_error_flags(sales: DataFrame) -> DataFrame:
    """Add the flags ``key_fault``, ``date_fault``, ``amount_fault`` and ``any_fault``."""
    return _validate_sales(sales).drop(*_DATES, *_MEASURES)


def get_valid_lines(sales: DataFrame) -> DataFrame:
    """The lines without any fault, as silver rows. They need no repair."""
    values = (col(value).alias(raw) for value, raw in (_DATES | _MEASURES).items())
    return _validate_sales(sales).filter("NOT any_fault").select(*SALES_KEYS, *values)


def sample_for_review(sales: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """``size`` random lines with each kind of amount fault, and as many clean ones."""
    judged = _with_parsed_values(sales).select(
        *sales.columns, _amount_error_type().alias("stratum")
    )
    sample = stratified_sample(
        judged.fillna("clean", ["stratum"]), "stratum", size, seed
    )
    return sample.select("stratum", "stratum_rows", *sales.columns)


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """The orders whose lines disagree on customer or order date, or that repeat a line."""
    dated = drop_null_keys(sales, ["sls_ord_num"]).withColumn(
        "order_date", expr(compact_date("sls_order_dt"))
    )
    return (
        join_lookup(
            dated,
            _find_candidate_orders(dated),
            "sls_ord_num",
            "semi",
            counted_by="lines",
        )
        .groupBy("sls_ord_num")
        .agg(
            count("*").alias("line_count"),
            count_distinct("sls_cust_id").alias("customers"),
            count_distinct("order_date").alias("order_dates"),
            (count("*") - count_distinct(struct(SALES.bronze.names))).alias(
                "repeated_lines"
            ),
        )
        .filter("customers > 1 OR order_dates > 1 OR repeated_lines > 0")
    )


def find_price_outliers(silver_sales: DataFrame, factor: int = 5) -> DataFrame:
    """The lines priced more than ``factor`` times above or below their product's exact median."""
    price = col("sls_price")
    median = col("median_price")
    priced = (
        drop_null_keys(silver_sales, ["sls_prd_key"])
        .select(
            "sls_ord_num",
            fold("sls_prd_key").alias("product_number"),
            "sls_cust_id",
            "sls_order_dt",
            with_pushdown_barrier(price).alias("sls_price"),
        )
        .filter(price > 0)
    )
    medians = compute_exact_medians(
        priced, ["product_number"], "sls_price", "median_price", "lines"
    )
    compared = join_lookup(
        priced, medians, "product_number", "inner", counted_by="lines"
    )
    outliers = compared.filter((price > median * factor) | (price * factor < median))
    return outliers.select(*priced.columns, median)


def _with_parsed_values(sales: DataFrame) -> DataFrame:
    """Add each date and measure as the load reads it."""
    dates = (
        f"{with_codegen_split(compact_date(raw))} AS {value}"
        for value, raw in _DATES.items()
    )
    measures = (
        f"{with_codegen_split(whole_number(raw))} AS {value}"
        for value, raw in _MEASURES.items()
    )
    return sales.selectExpr("*", *dates, *measures)


def _validate_sales(sales: DataFrame) -> DataFrame:
    groups = {
        "key_fault": _any_true_sql(f"{key} IS NULL" for key in SALES_KEYS),
        "date_fault": _any_true_sql(DATE_ERROR_CONDITIONS.values()),
        "amount_fault": _any_true_sql(AMOUNT_ERROR_CONDITIONS.values()),
    }
    # Flags from a generator can be filtered on without the text being read again for each rule.
    flagged = _with_parsed_values(sales).select(
        "*", explode_records([record(**groups)])
    )
    return flagged.withColumn("any_fault", expr(" OR ".join(groups)))


def _any_true_sql(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions)}) IS TRUE"


def _amount_error_type() -> Column:
    first = case_when(
        (holds, string_literal(fault))
        for fault, holds in AMOUNT_ERROR_CONDITIONS.items()
    )
    return with_pushdown_barrier(expr(first))


def _find_candidate_orders(dated: DataFrame) -> DataFrame:
    """All inconsistent orders and few others, found by shuffling one short row per order.

    Each line sets one bit, chosen by its hash, in each of two masks. Equal lines set the same
    bits, so an order with as many bits in a mask as it has lines repeats none.
    """
    line_hash = f"hash({', '.join(SALES.bronze.names)})"
    bits = (
        f"bit_count(bit_or(shiftleft(1L, shiftright({line_hash}, {by}))))"
        for by in (0, 6)
    )
    suspect = (
        "min(sls_cust_id) < max(sls_cust_id) OR min(order_date) < max(order_date)"
        f" OR greatest({', '.join(bits)}) < count(*)"
    )
    figures = count("*").alias("lines"), expr(suspect).alias("suspect")
    return dated.groupBy("sls_ord_num").agg(*figures).filter("suspect").drop("suspect")
