"""Predefined data quality checks, profiles and previews over a directory of raw Parquet tables."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.conventions import REPORTING_DATE
from cupel.operators import checks, profiling
from cupel.operators.shaping import with_labels, union_all
from cupel.plans.rules import EARLIEST_BIRTH_DATE, get_latest_customer_records
from cupel.plans.silver import load_silver
from cupel.plans.views import Views
from cupel.quality import (
    deliveries,
    gate,
    identity,
    previews,
    products,
    reconciliation,
    relationships,
    sales,
    text,
)
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SALES_MEASURES,
    SOURCE_TABLES,
    SourceTable,
)
from cupel.sources.extracts import validate_lines, get_rejected_lines
from cupel.sources.parallel import run_in_parallel
from cupel.sources.tables import RawTables
from cupel.sources.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the quality gate before (bronze) and after (silver) cleansing."""
    warehouse = Warehouse.scratch(spark)
    views = Views.of_folder(spark, data_dir, as_of)
    check_bronze = partial(gate.run_quality_gate, warehouse.bronze, as_of, views.bronze)
    check_silver = partial(gate.run_quality_gate, warehouse.silver, as_of, views.silver)
    return union_all(run_in_parallel(spark, [check_bronze, check_silver]))


def warehouse_failed_rows(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the full rows that fail each rule in the stored bronze and silver layers."""
    warehouse = _create_bronze_warehouse(spark, data_dir, SOURCE_TABLES)
    load_silver(warehouse, as_of)
    layers = warehouse.bronze, warehouse.silver
    tasks = [partial(gate.store_failed_rows, layer, as_of=as_of) for layer in layers]
    return union_all(run_in_parallel(spark, tasks))


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer records as stored in the bronze layer, for exploration."""
    return _create_bronze_warehouse(spark, data_dir, [CUSTOMERS]).bronze.scan(
        CUSTOMERS.name
    )


def check_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate raw customer ids."""
    return checks.find_key_violations(
        RawTables(spark, data_dir).bronze(CUSTOMERS), ["cst_id"]
    )


def check_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and category values with leading or trailing spaces."""

    def check_table(table: SourceTable, df: DataFrame) -> DataFrame:
        return text.find_untrimmed_values(
            df, df.columns[0], text.TRIMMED_COLUMNS[table]
        )

    return _inspect_tables(spark, data_dir, text.TRIMMED_COLUMNS, check_table)


def check_birth_dates(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find raw ERP customers with an out-of-range birth date."""
    demographics = RawTables(spark, data_dir).bronze(DEMOGRAPHICS)
    return checks.find_out_of_range(demographics, "bdate", EARLIEST_BIRTH_DATE, as_of)


def check_location_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw ERP location ids with an unexpected length."""
    locations = RawTables(spark, data_dir).bronze(LOCATIONS)
    return checks.find_length_mismatches(
        locations, "cid", gate.LOCATION_ID_LENGTH["bronze"]
    )


def check_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales lines with unparseable dates, or a ship or due date before the order date."""
    return sales.find_date_errors(RawTables(spark, data_dir).bronze(SALES))


def check_sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw sales lines with unparseable, missing, non-positive or inconsistent measures."""
    return sales.find_amount_errors(RawTables(spark, data_dir).bronze(SALES))


def check_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting customers or order dates, or with duplicate lines."""
    return sales.find_inconsistent_orders(RawTables(spark, data_dir).bronze(SALES))


def check_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines priced far from the product median, which cleansing does not detect."""
    return sales.find_price_outliers(Views.of_folder(spark, data_dir).silver(SALES))


def check_product_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions with missing, reversed, overlapping or gapped validity periods."""
    return products.find_interval_errors(RawTables(spark, data_dir).bronze(PRODUCTS))


def check_key_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the silver tables for orphan keys and duplicate matches before they are joined."""
    return relationships.check_referential_integrity(
        Views.of_folder(spark, data_dir).silver
    )


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys in sales that have no dimension row, with sales totals."""
    views = Views.of_folder(spark, data_dir)
    dimensions = views.customer_ids(), views.dim_products()
    return relationships.find_orphan_keys(views.sales_lines(), *dimensions)


def check_gender_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose gender differs between the CRM and the ERP, or within the ERP."""
    read_silver = Views.of_folder(spark, data_dir).silver
    return relationships.find_gender_conflicts(
        read_silver(CUSTOMERS), read_silver(DEMOGRAPHICS)
    )


def check_invisible_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invisible and control characters in every bronze string column."""
    return _profile_all_tables(spark, data_dir, profiling.ghost_characters)


def lookup_demographics_by_suffix(
    spark: SparkSession, data_dir: str, customer_number: str = "KN00020000"
) -> DataFrame:
    """Look up a customer's raw ERP rows by id suffix. Defaults to the marketplace customer."""
    demographics = RawTables(spark, data_dir).bronze(DEMOGRAPHICS)
    return checks.find_by_suffix(demographics, "cid", customer_number)


def match_erp_ids_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ERP ids to CRM numbers by suffix to reveal prefixes that cleansing does not handle."""
    read_bronze = RawTables(spark, data_dir).bronze
    return identity.match_erp_ids(read_bronze(DEMOGRAPHICS), read_bronze(CUSTOMERS))


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers registered under two different ids."""
    return identity.find_near_duplicates(
        Views.of_folder(spark, data_dir).dim_customers()
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids by shared customer numbers."""
    return identity.build_identity_clusters(
        RawTables(spark, data_dir).bronze(CUSTOMERS)
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of customer ids into one golden record."""
    views = Views.of_folder(spark, data_dir)
    clusters = identity.build_identity_clusters(views.bronze(CUSTOMERS))
    return identity.build_golden_records(views.dim_customers(), clusters)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, exact distinct count, range and width of every bronze column."""
    return _profile_all_tables(spark, data_dir, profiling.column_profile)


def profile_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct value in the categorical columns."""
    read_bronze = RawTables(spark, data_dir).bronze
    columns = {
        CUSTOMERS: ["cst_marital_status", "cst_gndr"],
        DEMOGRAPHICS: ["gen"],
        CATEGORIES: ["cat", "subcat", "maintenance"],
    }
    return union_all(
        profiling.profile_distinct_values(read_bronze(table), columns[table])
        for table in columns
    )


def profile_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile value lengths in each ERP table's last column to expose hidden carriage returns."""
    erp_dfs = map(
        RawTables(spark, data_dir).bronze, (DEMOGRAPHICS, LOCATIONS, CATEGORIES)
    )
    return union_all(
        profiling.value_length_profile(df, df.columns[-1:]) for df in erp_dfs
    )


def profile_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of keys, dates and numbers, with an example of each."""
    columns = {
        CUSTOMERS: ["cst_key"],
        PRODUCTS: ["prd_key", "prd_cost"],
        SALES: ["sls_ord_num", "sls_prd_key", *SALES_DATES, *SALES_MEASURES],
        DEMOGRAPHICS: ["cid"],
        LOCATIONS: ["cid"],
        CATEGORIES: ["id"],
    }

    def profile_table(table: SourceTable, df: DataFrame) -> DataFrame:
        return profiling.value_patterns(df, columns[table])

    return _inspect_tables(spark, data_dir, columns, profile_table)


def profile_trimmed_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ERP gender spellings that trimming alone would leave."""
    return profiling.profile_trimmed_values(
        RawTables(spark, data_dir).bronze(DEMOGRAPHICS), "gen"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every bronze column, as a cheap post-load profile."""
    return _profile_all_tables(spark, data_dir, profiling.estimated_cardinality)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find customers, products and order numbers with at least ``min_share`` of raw sales lines."""
    keys = ["sls_cust_id", "sls_prd_key", "sls_ord_num"]
    heavy_hitters = profiling.find_heavy_hitters(
        RawTables(spark, data_dir).bronze(SALES), keys, min_share
    )
    return heavy_hitters.withColumnRenamed("row_count", "rows_estimate")


def sales_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of raw sales lines per amount error type, for manual review."""
    return sales.sample_for_review(RawTables(spark, data_dir).bronze(SALES), seed=seed)


def erp_line_break_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the line breaks left by CRLF files from the last column of each ERP table."""

    def clean_last_column(table: SourceTable, df: DataFrame) -> DataFrame:
        return text.remove_line_breaks(
            df, table.bronze.names[0], table.bronze.names[-1]
        )

    return _inspect_tables(
        spark, data_dir, (DEMOGRAPHICS, LOCATIONS, CATEGORIES), clean_last_column
    )


def preview_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the raw record that deduplication keeps for each customer."""
    return get_latest_customer_records(
        RawTables(spark, data_dir).bronze(CUSTOMERS), rank_as="flag_"
    )


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draft decoding of marital status and gender on all raw customer records."""
    return previews.preview_customers(RawTables(spark, data_dir).bronze(CUSTOMERS))


def preview_demographics(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Preview the draft cleansing rules for ERP customers."""
    return previews.preview_demographics(
        RawTables(spark, data_dir).bronze(DEMOGRAPHICS), as_of
    )


def preview_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draft country rule beside the raw value."""
    return previews.preview_locations(RawTables(spark, data_dir).bronze(LOCATIONS))


def preview_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the draft cleansing rules for category ids and the maintenance flag."""
    return previews.preview_categories(RawTables(spark, data_dir).bronze(CATEGORIES))


def bronze_silver_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize the effect of cleansing on every bronze column."""

    def reconcile_table(table: SourceTable, df: DataFrame) -> DataFrame:
        return reconciliation.reconcile(table, df, as_of)

    return _inspect_tables(spark, data_dir, SOURCE_TABLES, reconcile_table)


def sales_repair_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly bridge from CRM to silver revenue, showing the effect of amount repairs."""
    return reconciliation.build_revenue_bridge(RawTables(spark, data_dir).bronze(SALES))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver values that would change under the corrected rules, with row counts."""
    read_bronze = RawTables(spark, data_dir).bronze
    affected_columns = {
        SALES: ["sls_sales", "sls_price"],
        LOCATIONS: ["cntry"],
        CATEGORIES: ["maintenance"],
    }
    return union_all(
        reconciliation.compare_modes(table, read_bronze(table), columns)
        for table, columns in affected_columns.items()
    )


def extract_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for missing files, wrong headers, line endings and blank lines."""
    return deliveries.check_delivery_files(RawTables(spark, data_dir).archived_lines())


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected lines of each delivered file by likely cause."""
    lines = RawTables(spark, data_dir).archived_lines()
    return deliveries.count_reject_causes(
        get_rejected_lines(validate_lines(lines, SOURCE_TABLES))
    )


def delivery_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column drift between consecutive deliveries, such as two swapped columns."""
    return deliveries.detect_column_drift(RawTables(spark, data_dir).archived_lines())


def delivery_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed customer records that each delivery inserts, deletes or updates."""
    return deliveries.diff_customer_snapshots(
        RawTables(spark, data_dir).archived_lines()
    )


def _inspect_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[SourceTable],
    inspect_fn: Callable[[SourceTable, DataFrame], DataFrame],
) -> DataFrame:
    read_bronze = RawTables(spark, data_dir).bronze
    return union_all(
        with_labels(inspect_fn(table, read_bronze(table)), table_name=table.name)
        for table in tables
    )


def _profile_all_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return _inspect_tables(spark, data_dir, SOURCE_TABLES, lambda _, df: profile_fn(df))


def _create_bronze_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[SourceTable]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    read_bronze = RawTables(spark, data_dir).bronze
    run_in_parallel(
        spark,
        [
            partial(warehouse.bronze.full_refresh, t.name, read_bronze(t))
            for t in tables
        ],
    )
    return warehouse
