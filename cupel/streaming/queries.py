"""Predefined backfills over a directory of raw Parquet tables.

Each streams an entire table through one job into a new scratch warehouse and returns the stored
result. The job runs in several micro-batches, stopping and restarting after the first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.views import Views
from cupel.schemas import CUSTOMERS, SALES
from cupel.sources.tables import ARCHIVE_TABLE, DAILY_EXTRACTS, RAW_SCHEMAS, RawTables
from cupel.sources.warehouse import BATCH_COLUMN, Warehouse
from cupel.streaming import sales
from cupel.streaming.customers import latest_customers
from cupel.streaming.feed import Job, backfill
from cupel.streaming.ingest import ingest_lines, summarize_ingest


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route archived CSV lines to their bronze tables or the quarantine and return line counts."""
    bronze = Warehouse.scratch(spark).bronze
    _backfill(spark, data_dir, ARCHIVE_TABLE, partial(ingest_lines, layer=bronze))
    return summarize_ingest(bronze)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver customers table from out-of-order raw records."""
    silver = Warehouse.scratch(spark).silver
    _backfill(spark, data_dir, CUSTOMERS.name, partial(latest_customers, layer=silver))
    return silver.scan(CUSTOMERS.name, [*CUSTOMERS.silver.names, "records_seen"])


def stream_sales_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse each sales line, enrich it with dimension attributes and write it exactly once."""
    gold = Warehouse.scratch(spark).gold
    views = Views.of_folder(spark, data_dir)
    job = sales.build_enrichment_job(gold, views.dim_customers(), views.dim_products())
    _backfill(spark, data_dir, SALES.name, job)
    return gold.scan(sales.ENRICHED_SALES).drop(BATCH_COLUMN)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales totals, updating them as late data arrives."""
    gold = Warehouse.scratch(spark).gold
    _backfill(spark, data_dir, SALES.name, partial(sales.daily_totals, layer=gold))
    return gold.scan(sales.DAILY_SALES)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lines of the daily sales extracts."""
    bronze = Warehouse.scratch(spark).bronze
    _backfill(
        spark,
        data_dir,
        DAILY_EXTRACTS[SALES],
        partial(sales.distinct_lines, layer=bronze),
    )
    return bronze.scan(sales.DISTINCT_LINES).drop(BATCH_COLUMN)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines per daily sales extract and flag extracts above the alert threshold."""
    bronze = Warehouse.scratch(spark).bronze
    _backfill(
        spark,
        data_dir,
        DAILY_EXTRACTS[SALES],
        partial(sales.quality_monitor, layer=bronze),
    )
    return bronze.scan(sales.DAILY_QUALITY)


def _backfill(spark: SparkSession, data_dir: str, table: str, job: Job) -> None:
    backfill(spark, RawTables(spark, data_dir).path(table), RAW_SCHEMAS[table], job)
