"""Idempotent streaming sinks: replaying a micro-batch after a restart does not change the output."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from cupel.sources.warehouse import BATCH_COLUMN, Layer


def append_once(layer: Layer, table: str, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to its own partition of ``table``, overwriting any earlier attempt.

    Batch IDs start at 0 for each checkpoint, so all writes to a table must use the same checkpoint.
    """
    batch_df = rows.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint"))
    layer.ensure_table(table, batch_df.schema, [BATCH_COLUMN])
    layer.overwrite_partitions(table, batch_df)


def build_append_writer(rows: DataFrame, layer: Layer, table: str) -> DataStreamWriter:
    """Build a writer that appends each row of a stream to ``table`` exactly once."""
    return rows.writeStream.foreachBatch(partial(append_once, layer, table))


def appending_distinct(rows: DataFrame, layer: Layer, table: str) -> DataStreamWriter:
    """Build a writer that appends each distinct row in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. Each micro-batch has a single timestamp that is stable across
    retries, so a row is new if its earliest and latest timestamps are equal.
    """
    is_new = F.min("_seen_at") == F.max("_seen_at")
    deduplicated_df = (
        rows.withColumn("_seen_at", current_timestamp())
        .groupBy(*rows.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    return build_append_writer(deduplicated_df, layer, table).outputMode("update")


def build_overwrite_writer(
    aggregated_df: DataFrame, layer: Layer, table: str
) -> DataStreamWriter:
    """Build a writer that overwrites ``table`` with a small aggregate after each micro-batch."""
    writer = aggregated_df.writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, _: layer.publish(table, batch_df.hint("rebalance"))
    )
