"""Bronze-to-silver reconciliation. Rows retain their original values, so no join is needed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, struct, trunc, when

from cupel.conventions import CleansingMode
from cupel.functions.measures import total
from cupel.functions.parsing import compact_date, whole_number
from cupel.functions.sql import case_when, string_literal, record, explode_records
from cupel.plans.rules import clean_table
from cupel.schemas import DATE, SALES, SourceTable

_CHANGE_TYPES = ("unchanged", "changed", "nulled", "filled")


def reconcile(
    table: SourceTable, bronze: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Count the rows cleansing drops and, per column, values it keeps, changes, nulls or fills."""
    columns = table.bronze.names
    parsed_struct = expr(
        record(**{name: _parsed_value_sql(table, name) for name in columns})
    )
    cleaned_df = clean_table(
        table, _with_raw_struct(bronze).withColumn("read", parsed_struct), as_of
    )
    changes_df = cleaned_df.selectExpr(
        *(f"{_change_type_sql(name)} AS {name}" for name in columns)
    )

    def build_counts_sql(name: str) -> str:
        count_exprs = {
            change: f"count_if({name} = '{change}')" for change in _CHANGE_TYPES
        }
        return record(
            column_name=string_literal(name), silver_rows="count(*)", **count_exprs
        )

    rows_dropped = bronze.agg(count("*")).scalar() - col("silver_rows")
    counts_df = changes_df.agg(explode_records(map(build_counts_sql, columns)))
    return counts_df.select(
        "column_name", rows_dropped.alias("rows_dropped"), *_CHANGE_TYPES
    )


def compare_modes(
    table: SourceTable, bronze: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count rows for each pair of values that differ between the exact and corrected modes."""
    exact_df = clean_table(table, _with_raw_struct(bronze))
    raw_with_exact_df = exact_df.select("raw.*", struct(*columns).alias("exact"))
    value_pairs = (
        record(
            column_name=string_literal(name), original=f"exact.{name}", corrected=name
        )
        for name in columns
    )
    return (
        clean_table(table, raw_with_exact_df, mode=CleansingMode.CORRECTED)
        .select(explode_records(value_pairs))
        .filter("original IS DISTINCT FROM corrected")
        .groupBy(
            "column_name",
            col("original").cast("string").alias("original_value"),
            col("corrected").cast("string").alias("corrected_value"),
        )
        .agg(count("*").alias("row_count"))
    )


def build_revenue_bridge(
    raw_sales: DataFrame, *, mode: CleansingMode = CleansingMode.EXACT
) -> DataFrame:
    """Reconcile the revenue reported by the CRM with silver revenue for each order month.

    ``stated_amount`` plus the filled, changed and nulled adjustments equals
    ``silver_amount``. Lines without an order date are grouped into a separate row.
    """
    source_amount = col("stated")
    silver_amount = col("sls_sales")
    source_df = raw_sales.withColumn(
        "stated", expr(_parsed_value_sql(SALES, "sls_sales"))
    )
    return (
        clean_table(SALES, source_df, mode=mode)
        .groupBy(trunc("sls_order_dt", "month").alias("order_month"))
        .agg(
            count_if(~source_amount.eqNullSafe(silver_amount)).alias("repaired_lines"),
            total(source_amount).alias("stated_amount"),
            total(when(source_amount.isNull(), silver_amount)).alias("filled_amount"),
            total(silver_amount - source_amount).alias("changed_amount"),
            total(when(silver_amount.isNull(), -source_amount)).alias("nulled_amount"),
            total(silver_amount).alias("silver_amount"),
        )
    )


def _with_raw_struct(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("raw", struct("*"))


def _parsed_value_sql(table: SourceTable, name: str) -> str:
    """Build SQL that parses a bronze column to its silver type without applying repairs."""
    if table.silver[name].dataType == table.bronze[name].dataType:
        return name
    return (
        compact_date(name)
        if table.silver[name].dataType == DATE
        else whole_number(name)
    )


def _change_type_sql(name: str) -> str:
    """Build SQL that classifies how a value changed. Parsing alone counts as unchanged."""
    cases = [
        (f"raw.{name} IS NOT NULL AND {name} IS NULL", "'nulled'"),
        (f"raw.{name} IS NULL AND {name} IS NOT NULL", "'filled'"),
        (f"read.{name} IS DISTINCT FROM {name}", "'changed'"),
    ]
    return case_when(cases, "'unchanged'")
