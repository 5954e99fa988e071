"""Star schema: build the customer and product dimensions and sales fact from CRM and ERP data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, struct, trim, when

from cupel.conventions import NOT_AVAILABLE
from cupel.functions.text import fold, normalize_join_key
from cupel.operators.checks import drop_null_keys, drop_null_results
from cupel.operators.joins import IdBitmap, LookupTable, join_lookup, join_lookups
from cupel.operators.shaping import union_all
from cupel.operators.versions import get_latest_per_key
from cupel.schemas import SALES
from cupel.sources.scratch import checkpoint

FACT_COLUMNS = (
    "order_number",
    "product_number",
    "product_id",
    "customer_id",
    "order_date",
    "ship_date",
    "due_date",
    "amount",
    "quantity",
    "price",
    "customer_found",
    "product_found",
)

# Broadcast threshold: dimensions up to this measured size are broadcast to avoid shuffling sales.
DIMENSION_BYTES = 64 << 20


def dim_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per silver customer, enriched with the ERP birth date and country.

    The ERP may have several rows per customer number, so they are aggregated before the join,
    taking the earliest birth date, the lexicographically first country, and the gender if all
    known values agree. The ERP gender is only a fallback for a missing CRM gender.
    """
    erp = (
        union_all([demographics, locations])
        .groupBy(normalize_join_key("cid").alias("erp_key"))
        .agg(
            F.min("bdate").alias("birth_date"),
            F.min(_null_if_not_available("cntry")).alias("country"),
            _single_value_or_null(_null_if_not_available("gen")).alias("erp_gender"),
        )
    )
    joined = join_lookup(
        customers.withColumn("erp_key", normalize_join_key("cst_key")), erp, "erp_key"
    )
    return joined.select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("customer_number"),
        col("cst_firstname").alias("first_name"),
        col("cst_lastname").alias("last_name"),
        col("cst_marital_status").alias("marital_status"),
        coalesce(_null_if_not_available("cst_gndr"), "erp_gender").alias("gender"),
        "birth_date",
        "country",
        col("cst_create_date").alias("create_date"),
    ).fillna(NOT_AVAILABLE, ["gender", "country"])


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the latest open version of each product number, enriched with its ERP category."""
    open_versions = products.filter(col("prd_end_dt").isNull()).withColumn(
        "product_number", normalize_join_key("prd_key_order")
    )
    current = get_latest_per_key(
        drop_null_keys(open_versions, ["product_number"]),
        ["product_number"],
        ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"],
    )
    nulls_last = struct(isnull("cat"), "cat", isnull("subcat"), "subcat", "maintenance")
    lookup = categories.groupBy(fold("id").alias("erp_key")).agg(
        F.min(nulls_last).alias("erp")
    )
    joined = join_lookup(
        current.withColumn("erp_key", fold("prd_cat_id")), lookup, "erp_key"
    )
    return joined.select(
        "product_number",
        col("prd_id").alias("product_id"),
        col("prd_nm").alias("product_name"),
        col("prd_cat_id").alias("category_id"),
        trim("erp.cat").alias("category"),
        trim("erp.subcat").alias("subcategory"),
        "erp.maintenance",
        col("prd_cost").alias("cost"),
        col("prd_line").alias("product_line"),
        col("prd_start_dt").alias("start_date"),
    ).fillna(NOT_AVAILABLE, ["category", "subcategory", "maintenance"])


def sales_lines(sales: DataFrame) -> DataFrame:
    """Map silver sales to the fact table's columns, ready for the dimension joins."""
    return sales.withColumn("sls_prd_key", fold("sls_prd_key")).selectExpr(
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "sls_cust_id AS customer_id",
        "sls_order_dt AS order_date",
        "sls_ship_dt AS ship_date",
        "sls_due_dt AS due_date",
        "sls_sales AS amount",
        "sls_quantity AS quantity",
        "sls_price AS price",
        *(name for name in sales.columns if name not in SALES.silver.names),
    )


class DimensionLookups:
    """Customer and product lookups for sales lines, including ``customer_key`` if present."""

    def __init__(self, customers: DataFrame, products: DataFrame) -> None:
        surrogate_keys = [name for name in customers.columns if name == "customer_key"]
        self._columns = (
            ["customer_id", "customer_found", *surrogate_keys],
            ["product_number", "product_id", "product_found"],
        )
        product_keys = products.selectExpr(
            "product_number", "product_id", "true AS product_found"
        )
        self._tables = (
            _build_customer_lookup(customers, surrogate_keys),
            LookupTable(product_keys, "product_number", worth_bytes=DIMENSION_BYTES),
        )

    def link(self, lines: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Join both dimensions, returning one row per line with :data:`FACT_COLUMNS` first."""
        joined = join_lookups(lines, self._tables, like).fillna(False)
        return joined.select(
            *FACT_COLUMNS, *(c for c in joined.columns if c not in FACT_COLUMNS)
        )

    def outdated_orders(self, fact: DataFrame) -> DataFrame:
        """Return the ``order_number`` of fact rows whose dimension references are stale.

        Each dimension is compared with the distinct stored references, not with every fact row.
        """

        def find_stale_orders(
            lookup: LookupTable | IdBitmap, columns: list[str]
        ) -> DataFrame:
            key, reference = columns[0], struct(*columns)
            stored = (
                fact.select(*columns).distinct().select(key, reference.alias("_stored"))
            )
            refreshed = lookup.join(checkpoint(stored)).fillna(False)
            stale_keys = refreshed.filter(reference != col("_stored")).select(key)
            return (
                LookupTable(stale_keys, key).sift(fact, "semi").select("order_number")
            )

        return union_all(map(find_stale_orders, self._tables, self._columns))


def fact_sales(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one fact row per sales line, with a match flag for each dimension."""
    return DimensionLookups(customers, products).link(lines)


def filter_dated_lines(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the sales lines whose order date and ``keys`` are all non-null."""
    return drop_null_results(
        drop_null_keys(lines, keys) if keys else lines, ["order_date"]
    )


def with_dimension_attributes(
    df: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Add string columns from a dimension, using ``NOT_AVAILABLE`` for unmatched keys."""
    return join_lookup(df, dimension.select(key, *columns), key).fillna(
        NOT_AVAILABLE, columns
    )


def _build_customer_lookup(
    customers: DataFrame, surrogate_keys: list[str]
) -> LookupTable | IdBitmap:
    """Build an id bitmap, or a lookup table if there is a surrogate key or a duplicate id."""
    if not surrogate_keys:
        bitmap = IdBitmap(customers, "customer_id", "customer_found", DIMENSION_BYTES)
        if not bitmap.has_repeats:
            return bitmap
    customer_keys = customers.selectExpr(
        "customer_id", *surrogate_keys, "true AS customer_found"
    )
    return LookupTable(customer_keys, "customer_id")


def _null_if_not_available(label: str) -> Column:
    return nullif(label, lit(NOT_AVAILABLE))


def _single_value_or_null(value: Column) -> Column:
    return when(F.min(value) == F.max(value), F.min(value))
