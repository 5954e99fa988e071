"""Exact row numbers, running totals, medians and scores for groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cupel.functions.columns import first_match
from cupel.functions.measures import integer_divide
from cupel.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each named, non-null value.

    The first is the group's cumulative sum through the current row, the second is the group
    total. ``order_by`` should be unique within a group.

    Rows are evenly range-partitioned and summed in parallel. Only groups that span a partition
    boundary need subtotals from other partitions, and each partition has at most two such groups,
    so the broadcast size depends on the number of partitions rather than the data volume.
    """
    group_key = struct(lit(0), *within)
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_group", group_key)

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    subtotals, offsets, results = [], [], []
    for name, value in values.items():
        local_sum = f"_own_{name}"
        preceding_sum = f"_before_{name}"
        other_sum = f"_others_{name}"
        subtotals.append(F.sum(value).alias(local_sum))
        offsets.append(F.sum(local_sum).over(preceding_window).alias(preceding_sum))
        offsets.append(
            (F.sum(local_sum).over(group_window) - col(local_sum)).alias(other_sum)
        )
        results.append(
            (F.sum(value).over(running_window) + zeroifnull(preceding_sum)).alias(
                f"running_{name}"
            )
        )
        results.append(
            (F.sum(value).over(total_window) + zeroifnull(other_sum)).alias(
                f"total_{name}"
            )
        )

    offsets_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*subtotals)
        .select(
            "_slice", "_group", count("*").over(group_window).alias("_slices"), *offsets
        )
        .filter(col("_slices") > 1)
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), ["_slice", "_group"], "left")
    return joined_df.select(*df.columns, *results)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], into: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by the unique ``order_by`` values."""
    numbered_df = with_running_totals(df, order_by, {"rows": lit(1)})
    return numbered_df.select(*df.columns, col("running_rows").alias(into))


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    into: str,
    count_column: str | None = None,
) -> DataFrame:
    """Return the exact median of ``column`` per key, ignoring nulls.

    An even count averages the two middle values. ``count_column`` adds the number of values.
    """
    histogram = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    cumulative_df = with_running_totals(
        histogram, [column], {"rows": col("count")}, within=keys
    )
    running_rows = col("running_rows")
    total_rows = col("total_rows")
    is_median = (running_rows * 2 >= total_rows) & (
        (running_rows - col("count")) * 2 <= total_rows
    )
    count_aggs = [F.max(total_rows).alias(count_column)] if count_column else []
    return (
        cumulative_df.filter(is_median)
        .groupBy(*keys)
        .agg(avg(column).alias(into), *count_aggs)
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each named integer metric; higher is better.

    Scores are based on the exact fraction of rows with a lower value, so ties get the same score.
    Only the lower bound of each level is collected, and the rows are scored without a join.
    ``df`` is read twice.
    """
    wide_df = df.select(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
    )
    long_df = wide_df.unpivot([], list(metrics), "score", "merit")
    histogram = long_df.groupBy("score", "merit").count()
    cumulative_df = with_running_totals(
        histogram, ["merit"], {"rows": col("count")}, within=["score"]
    )
    level = (
        integer_divide((col("running_rows") - col("count")) * levels, col("total_rows"))
        + 1
    )
    thresholds_df = cumulative_df.groupBy("score", level.alias("level")).agg(
        F.min("merit").alias("merit")
    )
    thresholds_desc = sorted(thresholds_df.collect(), key=lambda row: -row.level)

    def build_score(name: str) -> Column:
        cases = (
            (metrics[name] >= t.merit, t.level)
            for t in thresholds_desc
            if t.score == name
        )
        return first_match(cases, 1)

    return df.withColumns({name: build_score(name) for name in metrics})
