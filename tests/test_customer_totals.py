"""Tests that the task count for aggregating customer totals scales with sales volume."""

from pyspark.sql.functions import count, spark_partition_id

from cupel.operators import skew
from cupel.reports.customers import customer_totals
from tests.compare import to_multiset
from tests.plan_metrics import max_aggregation_groups


def _make_skewed_lines(spark):
    return spark.range(0, 160_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, -1, id % 20000) AS customer_id",
        "string(id % 20000) AS order_number",
        "if(id % 2 = 0, 'P', NULL) AS product_number",
        "1L AS quantity",
        "2L AS amount",
        "date(NULL) AS order_date",
    )


def _count_lines_by_customer(lines):
    return lines.groupBy("customer_id").agg(count("*").alias("lines"))


def test_order_spanning_all_partitions_is_aggregated_in_one_task(spark):
    customers_df = spark.range(-1, 3).selectExpr(
        "id AS customer_id", "'France' AS country"
    )
    totals_df = customer_totals(_make_skewed_lines(spark), customers_df)
    actual_df = totals_df.select("customer_id", "orders", "products", "amount")
    assert to_multiset(actual_df) == to_multiset(
        [(-1, 2000, 1, 32_000), (0, 0, 0, 0), (1, 1, 0, 16), (2, 1, 1, 16)]
    )
    assert max_aggregation_groups(actual_df) < 3 * 20_000


def test_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_AGGREGATED_ROWS_PER_TASK", 2000)
    counts_df = skew.aggregate_by(
        _make_skewed_lines(spark), ["customer_id"], _count_lines_by_customer
    )
    partition_counts_df = (
        counts_df.filter("customer_id >= 0").groupBy(spark_partition_id()).sum("lines")
    )
    assert max(line_count for _, line_count in partition_counts_df.collect()) < 2 * 2000
