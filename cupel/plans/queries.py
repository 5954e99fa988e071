"""Predefined loads over a directory of raw Parquet tables.

Each load runs in a new scratch warehouse and returns its output, leaving live tables unchanged.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.conventions import REPORTING_DATE, MeasureType, CleansingMode
from cupel.operators.shaping import with_labels, union_all
from cupel.plans.audit import AUDIT_COLUMNS, LoadFailed, StepFailed
from cupel.plans.bronze import (
    DEFAULT_MAX_ERRORS,
    QUARANTINE_COLUMNS,
    QUARANTINE_TABLE,
    load_bronze,
    load_deliveries,
    write_quarantine,
)
from cupel.plans.refresh import refresh_warehouse, summarize_tables
from cupel.plans.replay import replay_corrections, build_replay_report
from cupel.plans.routing import append_lines
from cupel.plans.silver import load_silver, refresh_table
from cupel.plans.star import FACT_COLUMNS, sales_lines
from cupel.plans.views import Views
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    INT,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SOURCE_TABLES,
    SourceTable,
    extend_schema,
)
from cupel.sources.archive import list_delivery_numbers, restore_files, source_root
from cupel.sources.extracts import belongs_to, validate_lines, get_rejected_lines
from cupel.sources.scratch import checkpoint, new_folder
from cupel.sources.tables import DAILY_EXTRACTS, RawTables
from cupel.sources.warehouse import Warehouse

MERGE_BATCHES = 2


def bronze_load(
    spark: SparkSession, data_dir: str, max_errors: int | None = DEFAULT_MAX_ERRORS
) -> DataFrame:
    """Load archived deliveries in order into the same bronze tables and return the audit rows."""
    lines_df = RawTables(spark, data_dir).archived_lines()
    restore_dir = _restore_source_files(lines_df, SOURCE_TABLES)
    warehouse = Warehouse.scratch(spark)
    audit_dfs = [
        spark.createDataFrame([], extend_schema(AUDIT_COLUMNS, delivery_no=INT)).limit(
            0
        )
    ]
    for delivery_no in list_delivery_numbers(lines_df):
        root = source_root(restore_dir, delivery_no)
        load = partial(
            load_bronze, warehouse, root, max_errors, delivery_no=delivery_no
        )
        audit_dfs.append(with_labels(_run_with_audit(load), delivery_no=delivery_no))
    return union_all(audit_dfs).select(
        "delivery_no",
        "step",
        "table_name",
        "status",
        "row_count",
        "rejected_count",
        "error",
    )


def bronze_load_restart(
    spark: SparkSession, data_dir: str, delivery_no: int = 2
) -> DataFrame:
    """Load a delivery with the default error limit, resume with no limit, and audit both runs."""
    root = _restore_delivery(spark, data_dir, delivery_no)
    load = partial(load_bronze, Warehouse.scratch(spark), root, delivery_no=delivery_no)
    audit_df = _audit_load_attempts(load, partial(load, max_errors=None, resume=True))
    return audit_df.select(
        "attempt", "step", "table_name", "status", "row_count", "rejected_count"
    )


def bronze_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM customer file of every delivery into bronze."""
    return _by_delivery(spark, data_dir, [CUSTOMERS]).drop("table_name")


def bronze_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM product file of every delivery into bronze."""
    return _by_delivery(spark, data_dir, [PRODUCTS]).drop("table_name")


def bronze_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM sales file of every delivery into bronze, with dates and measures as strings."""
    return _by_delivery(spark, data_dir, [SALES]).drop("table_name")


def bronze_erp_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three ERP files of every delivery into bronze and union the results.

    Each table populates only its own columns.
    """
    return _by_delivery(spark, data_dir, [DEMOGRAPHICS, LOCATIONS, CATEGORIES])


def bronze_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archived line that fails schema validation, with its rejection reason."""
    lines_df = RawTables(spark, data_dir).archived_lines()
    bronze = Warehouse.scratch(spark).bronze
    rejected_df = get_rejected_lines(validate_lines(lines_df, SOURCE_TABLES))
    write_quarantine(
        bronze, [rejected_df], list_delivery_numbers(lines_df), SOURCE_TABLES
    )
    return bronze.scan(QUARANTINE_TABLE, QUARANTINE_COLUMNS.names).drop("path")


def silver_customers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each customer, with names trimmed and codes mapped to labels."""
    return _load_silver_table(spark, data_dir, CUSTOMERS)


def silver_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product versions with split keys, cleansed attributes and recomputed end dates."""
    return _load_silver_table(spark, data_dir, PRODUCTS)


def silver_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales lines with parsed dates and repaired amounts and prices."""
    return _load_silver_table(spark, data_dir, SALES)


def silver_demographics_load(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load ERP customers: strip ID prefixes, null out-of-range birth dates, standardize gender."""
    return _load_silver_table(spark, data_dir, DEMOGRAPHICS, as_of)


def silver_locations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP locations, removing hyphens from IDs and mapping countries by first letter."""
    return _load_silver_table(spark, data_dir, LOCATIONS)


def silver_categories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP categories with hyphenated IDs and a standardized maintenance flag."""
    return _load_silver_table(spark, data_dir, CATEGORIES)


def silver_sales_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver sales in corrected mode, preserving a valid amount when the price is zero."""
    return _load_silver_table(spark, data_dir, SALES, mode=CleansingMode.CORRECTED)


def silver_sales_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver sales with two decimal places, preserving prices such as 12.50."""
    return _load_silver_table(spark, data_dir, SALES, measures=MeasureType.DECIMAL)


def silver_locations_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver locations in corrected mode, mapping countries only on a full alias match."""
    return _load_silver_table(spark, data_dir, LOCATIONS, mode=CleansingMode.CORRECTED)


def silver_categories_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver categories in corrected mode, parsing the flag from its text alone."""
    return _load_silver_table(spark, data_dir, CATEGORIES, mode=CleansingMode.CORRECTED)


def silver_load(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load all six silver tables in one run and return the audit rows."""
    bronze = RawTables(spark, data_dir).bronze_as_stored
    audit_df = load_silver(Warehouse.scratch(spark), as_of, bronze=bronze)
    return audit_df.select(
        "step", "table_name", "status", "rows_read", "row_count", "null_cells"
    )


def silver_load_restart(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Load silver in strict mode, resume allowing unparseable numbers, and audit both runs."""
    bronze = RawTables(spark, data_dir).bronze_as_stored
    load = partial(load_silver, Warehouse.scratch(spark), as_of, bronze=bronze)
    audit_df = _audit_load_attempts(
        partial(load, strict=True), partial(load, resume=True)
    )
    bad_rows = col("rejected_count").alias("bad_rows")
    return audit_df.select(
        "attempt", "step", "table_name", "status", "row_count", bad_rows
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    delivery_no: int = 1,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild all three layers from one archived delivery and summarize the resulting tables."""
    root = _restore_delivery(spark, data_dir, delivery_no)
    warehouse = Warehouse.scratch(spark)
    _run_with_audit(
        partial(refresh_warehouse, warehouse, root, as_of, delivery_no=delivery_no)
    )
    return summarize_tables(warehouse)


def _restore_source_files(lines_df: DataFrame, tables: Sequence[SourceTable]) -> str:
    restore_dir = new_folder(lines_df.sparkSession, "deliveries")
    restore_files(lines_df.filter(belongs_to(tables)), restore_dir)
    return restore_dir


def _restore_delivery(spark: SparkSession, data_dir: str, delivery_no: int) -> str:
    lines_df = (
        RawTables(spark, data_dir)
        .archived_lines()
        .filter(col("delivery_no") == delivery_no)
    )
    return source_root(_restore_source_files(lines_df, SOURCE_TABLES), delivery_no)


def _by_delivery(
    spark: SparkSession, data_dir: str, tables: Sequence[SourceTable]
) -> DataFrame:
    lines_df = RawTables(spark, data_dir).archived_lines()
    restore_dir = _restore_source_files(lines_df, tables)
    roots = {
        number: source_root(restore_dir, number)
        for number in list_delivery_numbers(lines_df)
    }
    bronze_dfs = load_deliveries(Warehouse.scratch(spark).bronze, tables, roots)
    return union_all(
        df.select(
            "delivery_no", lit(table.name).alias("table_name"), *table.bronze.names
        )
        for table, df in zip(tables, bronze_dfs, strict=True)
    )


def _load_silver_table(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    as_of: date = REPORTING_DATE,
    **options: CleansingMode | MeasureType,
) -> DataFrame:
    silver = Warehouse.scratch(spark).silver
    refresh_table(
        silver, table, RawTables(spark, data_dir).bronze(table), as_of, **options
    )
    return silver.scan(table.name, table.silver.names)


def _run_with_audit(load: Callable[[], DataFrame]) -> DataFrame:
    """Run ``load`` and return its audit rows, even if validation fails. Other errors propagate."""
    try:
        return load()
    except LoadFailed as exc:
        if not isinstance(exc.__cause__, StepFailed):
            raise
        return exc.steps


def _audit_load_attempts(*loads: Callable[[], DataFrame]) -> DataFrame:
    attempts = enumerate(loads, start=1)
    return union_all(
        with_labels(_run_with_audit(load), attempt=attempt)
        for attempt, load in attempts
    )
