"""Tests that referential integrity checks do not hold every key in every task."""

from cupel.quality.relationships import check_referential_integrity
from cupel.schemas import SALES
from tests.compare import to_multiset
from tests.plan_metrics import max_aggregation_groups


def test_key_present_in_all_sales_partitions_is_aggregated_by_one_task(frame, spark):
    sales_df = spark.range(0, 16_000, numPartitions=8).selectExpr(
        "id % 2000 AS sls_cust_id", "'P' AS sls_prd_key"
    )
    result_df = check_referential_integrity(
        lambda table: sales_df if table is SALES else frame([], table.silver)
    )
    assert ("sales_customer", 16_000, 0, 16_000, 0, 0, 0) in to_multiset(result_df)
    assert max_aggregation_groups(result_df) < 2100
