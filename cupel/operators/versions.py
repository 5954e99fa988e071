"""Operators for tables that hold several versions of a record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lead, lit, struct, when

from cupel.operators.skew import salt


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    rank_as: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls last).

    Ties are broken by the greatest remaining columns in schema order, so the result does not
    depend on row order. This is an aggregation, so each task emits one row per key and streaming
    input is supported. ``rank_as`` and ``count_as`` name optional output columns for the retained
    row's rank and the key's row count.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_latest"), count("*").alias("_rows")
    )
    output_columns = [
        col(name if name in keys else f"_latest.{name}") for name in df.columns
    ]
    if rank_as:
        output_columns.append(lit(1).alias(rank_as))
    if count_as:
        output_columns.append(col("_rows").alias(count_as))
    return grouped_df.select(*output_columns)


def with_next_start(
    df: DataFrame, key: Column, start: str, tiebreakers: Sequence[str], into: str
) -> DataFrame:
    """Add the next version's start per key, ordered by ``start`` and ``tiebreakers``, nulls first.

    A single window would send all versions of a key to one task, so the key is salted first. A
    version followed by another with the same start in its salt bucket is resolved in that bucket.
    Only the last version per bucket and start reaches the key's unsalted window, whose size is
    therefore bounded by the number of buckets times the number of distinct dates.
    """
    order_by = [start, *tiebreakers]
    salted_window = Window.partitionBy("_key", "_salt", start).orderBy(*order_by)
    key_window = Window.partitionBy("_key", "_settled_in").orderBy(*order_by)
    next_start = when(col("_settled_in").isNull(), lead(start).over(key_window))
    return (
        df.withColumns({"_key": key, "_salt": salt(df)})
        .withColumn("_settled_in", lead("_salt").over(salted_window))
        .withColumn(into, next_start.otherwise(col(start)))
        .drop("_key", "_salt", "_settled_in")
    )


def close_intervals(
    df: DataFrame, key: Column, start: str, end: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Set each version's ``end`` to the day before the next one starts, or null for the latest."""
    next_start_df = with_next_start(df, key, start, tiebreakers, into="_next_start")
    return next_start_df.withColumn(end, date_sub("_next_start", 1)).drop("_next_start")
