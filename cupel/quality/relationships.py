"""Referential integrity and consistency checks on silver tables, without row-level joins."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from cupel.functions.measures import total
from cupel.functions.text import normalize_join_key
from cupel.operators.checks import drop_null_keys
from cupel.operators.joins import join_lookup
from cupel.operators.shaping import with_labels, union_all
from cupel.plans.silver import TableReader
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    TEXT,
    SourceTable,
)


class Relationship(NamedTuple):
    """A foreign key relationship: each ``left`` row should match exactly one ``right`` row."""

    left: SourceTable
    left_key: str
    right: SourceTable
    right_key: str


RELATIONSHIPS = {
    "sales_customer": Relationship(SALES, "sls_cust_id", CUSTOMERS, "cst_id"),
    "sales_product": Relationship(SALES, "sls_prd_key", PRODUCTS, "prd_key_order"),
    "product_category": Relationship(PRODUCTS, "prd_cat_id", CATEGORIES, "id"),
    "customer_demographics": Relationship(CUSTOMERS, "cst_key", DEMOGRAPHICS, "cid"),
    "customer_location": Relationship(CUSTOMERS, "cst_key", LOCATIONS, "cid"),
}


def check_referential_integrity(read_silver: TableReader) -> DataFrame:
    """Report null, orphan, ambiguous and unused keys for each of the :data:`RELATIONSHIPS`.

    Join cardinality is derived from the per-key row counts on each side.
    """
    read_silver = cache(read_silver)

    def select_keys(
        name: str, table: SourceTable, key: str, is_left: bool
    ) -> DataFrame:
        join_key = (
            normalize_join_key(key)
            if table.silver[key].dataType == TEXT
            else col(key).cast("string")
        )
        keys_df = read_silver(table).select(join_key.alias("key"))
        return with_labels(keys_df, relationship=name, is_left=is_left)

    # A placeholder row, counted on neither side, keeps relationships of empty tables in the report.
    relationship_names = explode(lit(list(RELATIONSHIPS))).alias("relationship")
    key_dfs = [read_silver(SALES).sparkSession.range(1).select(relationship_names)]
    for name, (left, left_key, right, right_key) in RELATIONSHIPS.items():
        key_dfs += [
            select_keys(name, left, left_key, True),
            select_keys(name, right, right_key, False),
        ]
    # Each sales partition contains most customers, so partial aggregation would hold nearly all
    # keys in every task. Rebalancing limits each task to its share. Partition by is_left too, as
    # Spark splits a skewed key only if the counts have to be merged afterwards anyway.
    rebalanced_df = union_all(key_dfs).hint(
        "rebalance", "relationship", "key", "is_left"
    )
    key_counts = rebalanced_df.groupBy("relationship", "key").agg(
        count_if("is_left").alias("lefts"), count_if(~col("is_left")).alias("rights")
    )
    left_count = col("lefts")
    right_count = col("rights")
    has_key = col("key").isNotNull()
    return key_counts.groupBy("relationship").agg(
        total(left_count).alias("left_rows"),
        total(when(~has_key, left_count)).alias("missing_rows"),
        total(when(has_key & (right_count == 0), left_count)).alias("orphan_rows"),
        total(when(has_key & (right_count > 1), left_count)).alias("ambiguous_rows"),
        total(when(has_key, left_count * right_count)).alias("matched_pairs"),
        count_if(has_key & (left_count == 0)).alias("unused_keys"),
    )


def find_orphan_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer and product keys in sales that have no dimension row, with sales totals."""

    def find_orphans(name: str, dimension: DataFrame, key: str) -> DataFrame:
        sales_by_key = (
            drop_null_keys(lines, [key])
            .groupBy(key)
            .agg(
                count("*").alias("line_count"),
                total("amount").alias("amount"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
            )
        )
        orphans = sales_by_key.join(dimension, key, "anti").withColumn(
            key, col(key).cast("string")
        )
        return with_labels(
            orphans.withColumnRenamed(key, "unknown_key"), dimension=name
        )

    return find_orphans("customers", customers, "customer_id").union(
        find_orphans("products", products, "product_number")
    )


def find_gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Find silver customers with conflicting gender values across their CRM and ERP rows."""
    erp_df = demographics.groupBy(normalize_join_key("cid").alias("erp_key")).agg(
        count_if(col("gen") == "Female").alias("erp_female_rows"),
        count_if(col("gen") == "Male").alias("erp_male_rows"),
    )
    crm_df = customers.select(
        "cst_id",
        "cst_key",
        col("cst_gndr").alias("crm_gender"),
        normalize_join_key("cst_key").alias("erp_key"),
    )
    has_female = (col("crm_gender") == "Female") | (col("erp_female_rows") > 0)
    has_male = (col("crm_gender") == "Male") | (col("erp_male_rows") > 0)
    return (
        join_lookup(crm_df, erp_df, "erp_key", "inner")
        .filter(has_female & has_male)
        .drop("erp_key")
    )
