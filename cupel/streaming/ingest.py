"""Streaming ingestion of CSV lines into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from cupel.operators.shaping import with_labels, union_all
from cupel.plans.routing import SKIPPED_LINES, STREAM_QUARANTINE, append_lines
from cupel.schemas import SOURCE_TABLES
from cupel.sources.warehouse import Layer


def ingest_lines(lines: DataFrame, layer: Layer) -> DataStreamWriter:
    """Route each line of a known file to the bronze, quarantine or skipped-lines table.

    This is an alternative to the batch load: the tables retain all deliveries, identified by
    ``delivery_no``, and there is no reject limit. Each micro-batch is read and validated once.
    """
    return lines.writeStream.foreachBatch(partial(append_lines, layer))


def summarize_ingest(layer: Layer) -> DataFrame:
    """Count the accepted, rejected and skipped lines ingested so far, per delivery and file."""
    keys = ["delivery_no", "file_name"]
    accepted_dfs = (
        with_labels(layer.scan(table.name, ["delivery_no"]), file_name=table.file_name)
        for table in SOURCE_TABLES
    )
    lines_by_status = {
        "accepted_lines": union_all(accepted_dfs),
        "rejected_lines": layer.scan(STREAM_QUARANTINE, keys),
        "skipped_lines": layer.scan(SKIPPED_LINES, keys),
    }
    lines = union_all(
        with_labels(df, verdict=status) for status, df in lines_by_status.items()
    )
    return lines.groupBy(*keys).agg(
        *(count_if(col("verdict") == s).alias(s) for s in lines_by_status)
    )
