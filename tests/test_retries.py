"""Tests that task retries do not change stored rows or recorded counts."""

from pyspark import TaskContext
from pyspark.sql.functions import desc

from cupel import crosscheck
from cupel.operators.ranking import with_row_numbers
from cupel.plans.silver import refresh_table
from cupel.schemas import SALES
from cupel.sources.tables import RawTables
from tests.compare import assert_matches_sql, to_multiset


def _fail_first_task_attempt(df):
    """Wrap ``df`` so that each task's first attempt fails after emitting all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_load_stores_and_counts_each_row_once_after_retry(spark, warehouse, odd_dir):
    raw_df = RawTables(spark, odd_dir).bronze(SALES)
    counts = refresh_table(warehouse.silver, SALES, _fail_first_task_attempt(raw_df))
    assert counts["row_count"] == raw_df.count()
    stored_df = warehouse.silver.scan(SALES.name, SALES.silver.names)
    assert_matches_sql(
        stored_df, crosscheck.load_statement("silver_sales_load"), odd_dir
    )


def test_row_numbers_have_no_gaps_after_retry(unassisted):
    numbered_df = with_row_numbers(
        _fail_first_task_attempt(unassisted.range(0, 900, 1, 3)), [desc("id")], into="n"
    )
    assert to_multiset(numbered_df) == to_multiset((900 - n, n) for n in range(1, 901))
