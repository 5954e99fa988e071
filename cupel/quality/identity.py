"""Entity resolution: match records that refer to the same person under different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    lower,
    struct,
    substring,
    trim,
    when,
)

from cupel.conventions import NOT_AVAILABLE
from cupel.functions.text import fold, normalize_join_key
from cupel.operators.checks import drop_null_keys
from cupel.operators.components import connected_components
from cupel.operators.joins import longest_suffix_join, join_lookup
from cupel.operators.similarity import find_similar_pairs


def find_near_duplicates(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs in the customer dimension with similar names, blocking on birth date and country."""
    candidates = customers.filter(
        (col("country") != NOT_AVAILABLE)
        & (col("first_name") != "")
        & (col("last_name") != "")
    ).withColumn("name", lower(concat_ws(" ", "first_name", "last_name")))
    pairs = find_similar_pairs(
        candidates, "customer_id", "name", ["birth_date", "country"], max_edits
    )
    return pairs.toDF("customer_id_a", "customer_id_b", "distance")


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster the ids whose raw records share a customer number, directly or transitively.

    The cluster id is the smallest member id. Each id gets an edge only to the smallest id with the
    same number, so the edge count is linear rather than quadratic when many ids share a number.
    """
    customer_keys = drop_null_keys(raw_customers, ["cst_id"]).select(
        "cst_id", normalize_join_key("cst_key").alias("number")
    )
    shared_numbers = (
        customer_keys.groupBy("number")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    edges = (
        join_lookup(customer_keys, shared_numbers, "number", "inner")
        .select("cst_id", "first_id")
        .distinct()
    )
    members = connected_components(edges).toDF("cst_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    clustered = join_lookup(members, sizes, "cluster_id").unionByName(
        sizes.withColumn("cst_id", col("cluster_id"))
    )
    ids = customer_keys.select("cst_id").distinct()
    return ids.join(clustered, "cst_id", "left").select(
        "cst_id",
        coalesce("cluster_id", "cst_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def build_golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge customer dimension rows into one golden record per cluster with multiple ids.

    Each column comes from the most recently created customer that has a value for it, so a newer
    but sparse record does not overwrite known values from an older one.
    """

    def get_latest_known_value(name: str) -> Column:
        is_known = ~trim(col(name).cast("string")).isin("", NOT_AVAILABLE)
        candidate = struct("create_date", "customer_id", col(name).alias("value"))
        return F.max(when(is_known, candidate))["value"].alias(name)

    members = clusters.filter(col("cluster_size") > 1).withColumnRenamed(
        "cst_id", "customer_id"
    )
    attributes = [name for name in customers.columns if name != "customer_id"]
    return (
        customers.join(members, "customer_id")
        .groupBy("cluster_id", "cluster_size")
        .agg(*map(get_latest_known_value, attributes))
        .fillna(NOT_AVAILABLE, ["marital_status", "gender", "country"])
    )


def match_erp_ids(demographics: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Match each raw ERP id to a CRM customer number by longest suffix and extract its prefix."""
    erp_ids = drop_null_keys(demographics, ["cid"]).select("cid").distinct()
    crm_numbers = raw_customers.select(
        normalize_join_key("cst_key").alias("customer_number")
    )
    normalized_id = fold("cid")
    prefix = substring(
        normalized_id, 1, length(normalized_id) - length("customer_number")
    )
    return longest_suffix_join(erp_ids, normalized_id, crm_numbers).withColumn(
        "prefix", prefix
    )
