"""Data skew utilities: hot key detection, salting and skew-aware aggregation."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, spark_partition_id, xxhash64

# Keys below this share of the rows are left to adaptive execution, which splits large partitions.
HOT_KEY_SHARE = 0.005

# A sample of this size is enough to detect any key large enough to cause a straggler task.
_SAMPLE_FRACTION = 0.02

# Target rows per task. Bounds memory use, since a distinct count holds one entry per value.
_AGGREGATED_ROWS_PER_TASK = 400_000


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key: one per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(df: DataFrame) -> Column:
    """Return a salt below :func:`salt_count` that preserves a key's distribution in ``df``.

    The salt is derived from the row's partition ID. Unlike a row hash it separates exact
    duplicates, and unlike a random number it is deterministic across task retries.
    """
    return spark_partition_id() % salt_count(df)


def find_heavy_hitter_candidates(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> dict[str, list[Any]]:
    """Return up to ``1 / min_support`` candidate frequent values for each column.

    Every non-null value found in at least that fraction of the rows is included, but false
    positives are possible. Runs in a single pass without shuffling the rows.
    """
    frequent_items = (
        df.select(*columns).stat.freqItems(list(columns), min_support).first()
    )
    return {
        name: [value for value in values if value is not None]
        for name, values in zip(columns, frequent_items, strict=True)
    }


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches the hot keys of ``df``, which may include null keys.

    The hot keys are computed eagerly from a sample. Use the predicate only to distribute work;
    query results must not depend on it.
    """
    key_hash = xxhash64(*keys)
    sample_df = df.select(key_hash.alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    return key_hash.isin(
        find_heavy_hitter_candidates(sample_df, ["hash"], HOT_KEY_SHARE)["hash"]
    )


def is_hot_key_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count: str
) -> Column:
    """Return a predicate like :func:`is_hot_key`, using a precomputed ``count`` per key.

    At most ``1 / HOT_KEY_SHARE`` keys can be hot, so that many of the most frequent are selected.
    """
    key_hash = xxhash64(*keys)
    top_keys_df = (
        counts_df.orderBy(desc(count)).limit(round(1 / HOT_KEY_SHARE)).select(key_hash)
    )
    return key_hash.isin([value for (value,) in top_keys_df.collect()])


def aggregate_by(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key ``aggregate`` that gains little from map-side partial aggregation.

    Only hot keys are pre-aggregated before the shuffle. The remaining rows are repartitioned by
    key, with a partition count that scales with the input so that task memory stays bounded.
    """
    is_hot = is_hot_key(df, keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(df.count() / _AGGREGATED_ROWS_PER_TASK))
    hot_df = df.filter(is_hot)
    non_hot_df = df.filter(~is_hot).repartition(num_partitions, *keys)
    return aggregate(hot_df).union(aggregate(non_hot_df))
