"""Deterministic sampling with an exact sample size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from cupel.functions.measures import integer_divide
from cupel.operators.joins import join_lookup

_NUM_BINS = 1 << 16


def stratified_sample(
    df: DataFrame, stratum: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per non-null stratum, or all if it has fewer, and add ``stratum_rows``.

    Every row is equally likely, duplicate rows count separately, and the sample depends on the
    data and ``seed`` but not on row order or partitioning.

    Uses systematic sampling: rows are ordered by hash and selected at even intervals from a random
    offset. To avoid a full sort, a first pass counts the rows in each hash bin to find the bins
    that contain sampled rows, and a second pass shuffles and sorts only those bins.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    row_count = col("_rows")
    stratum_rows = col("stratum_rows")
    offset = pmod(xxhash64(lit(seed), stratum), stratum_rows)

    def count_samples_up_to(position: Column) -> Column:
        return integer_divide(
            position * least(lit(size), stratum_rows) + offset, stratum_rows
        )

    def count_samples(preceding_rows: Column) -> Column:
        return count_samples_up_to(preceding_rows + row_count) - count_samples_up_to(
            preceding_rows
        )

    binned_df = df.withColumn("_bin", pmod(row_hash, lit(_NUM_BINS)))
    stratum_window = Window.partitionBy(stratum)
    sampled_bins = (
        binned_df.groupBy(stratum, "_bin")
        .agg(count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum(row_count).over(stratum_window))
        .withColumn(
            "_before", F.sum(row_count).over(stratum_window.orderBy("_bin")) - row_count
        )
        .filter(count_samples(col("_before")) > 0)
        .drop("_rows")
    )

    bin_window = Window.partitionBy(stratum, "_bin").orderBy(row_hash, *df.columns)
    return (
        join_lookup(binned_df, sampled_bins, [stratum, "_bin"], "inner")
        .groupBy(*df.columns, "_bin", "_before", "stratum_rows")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_times",
            count_samples(
                col("_before") + F.sum(row_count).over(bin_window) - row_count
            ),
        )
        .withColumn("_copy", explode(array_repeat(lit(0), col("_times").cast("int"))))
        .select(*df.columns, "stratum_rows")
    )
