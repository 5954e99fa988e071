"""Streaming jobs for raw sales lines. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from cupel.conventions import NOT_AVAILABLE
from cupel.functions.measures import total
from cupel.operators.joins import LookupTable, join_lookups
from cupel.plans.rules import clean_sales
from cupel.plans.star import sales_lines
from cupel.quality.sales import with_error_flags
from cupel.schemas import SALES
from cupel.sources.warehouse import Layer
from cupel.streaming.feed import Job
from cupel.streaming.sinks import (
    append_once,
    appending_distinct,
    build_overwrite_writer,
)

DAILY_SALES = "daily_sales"
DAILY_QUALITY = "daily_sales_quality"
DISTINCT_LINES = "distinct_sales_lines"
ENRICHED_SALES = "enriched_sales"


def daily_totals(raw_sales: DataFrame, layer: Layer) -> DataStreamWriter:
    """Maintain sales totals by order date. The state holds one row per day."""
    totals_df = (
        sales_lines(clean_sales(raw_sales))
        .groupBy("order_date")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("quantity"),
            total("amount").alias("amount"),
            F.max("amount").alias("max_amount"),
        )
    )
    return build_overwrite_writer(totals_df, layer, DAILY_SALES)


def quality_monitor(
    extracts: DataFrame, layer: Layer, alert_percent: int = 10
) -> DataStreamWriter:
    """Maintain error counts per daily extract and flag error rates above ``alert_percent``."""
    metrics_df = (
        with_error_flags(extracts)
        .groupBy("extract_dt")
        .agg(
            count("*").alias("line_count"),
            count_if("key_fault").alias("key_faults"),
            count_if("date_fault").alias("date_faults"),
            count_if("amount_fault").alias("amount_faults"),
            count_if("any_fault").alias("faulty_lines"),
        )
        .withColumn(
            "alert", col("faulty_lines") * 100 > col("line_count") * alert_percent
        )
    )
    return build_overwrite_writer(metrics_df, layer, DAILY_QUALITY)


def distinct_lines(extracts: DataFrame, layer: Layer) -> DataStreamWriter:
    """Append the first occurrence of each raw line, dropping duplicates however late they arrive.

    The state holds every distinct line, so it needs the RocksDB state store configured in
    :mod:`cupel.session`.
    """
    return appending_distinct(
        extracts.select(*SALES.bronze.names), layer, DISTINCT_LINES
    )


def build_enrichment_job(
    layer: Layer, customers: DataFrame, products: DataFrame
) -> Job:
    """Build a job that cleanses raw lines, adds country and category, and appends exactly once.

    The dimensions are read once when the job is built, not for each micro-batch.
    """
    dimensions = (
        LookupTable(customers.select("customer_id", "country"), "customer_id"),
        LookupTable(products.select("product_number", "category"), "product_number"),
    )
    attributes = ["country", "category"]

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        enriched = join_lookups(lines, dimensions).fillna(NOT_AVAILABLE, attributes)
        append_once(
            layer,
            ENRICHED_SALES,
            enriched.select(*lines.columns, *attributes),
            batch_id,
        )

    def build_writer(raw_sales: DataFrame) -> DataStreamWriter:
        lines = sales_lines(clean_sales(raw_sales)).drop("ship_date", "due_date")
        return lines.writeStream.foreachBatch(write_batch)

    return build_writer
