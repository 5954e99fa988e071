"""Column profiling operators. Each profiles all columns together, not in one scan per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    explode,
    length,
    lit,
    mask,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType, StructField

from cupel.functions.measures import total
from cupel.functions.sql import string_literal, quoted, record, explode_records
from cupel.functions.text import fold, unpadded_length
from cupel.operators.cleansing import trim_columns
from cupel.operators.skew import find_heavy_hitter_candidates

# Control characters, the non-breaking space, zero-width characters and the byte order mark.
INVISIBLE_CHAR_PATTERN = r"[\x00-\x1F\x7F-\xA0\u200b-\u200d\ufeff]"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%, in at most 16 KB.
SKETCH_PRECISION = 14


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of the same type into ``column_name`` and ``value`` rows."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


def profile_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct values, including null, with their ``row_count``.

    Values that differ only in case and trailing spaces are grouped under the smallest variant.
    """
    value_counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    return (
        value_counts.groupBy("column_name", fold("value").alias("folded"))
        .agg(F.min("value").alias("value"), F.sum("count").alias("row_count"))
        .drop("folded")
    )


def value_length_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct values per column with their length ``len_``, to spot invisible characters."""
    values_df = profile_distinct_values(df, columns)
    return values_df.select(
        "column_name", "value", unpadded_length("value").alias("len_")
    )


def profile_trimmed_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct trimmed values of a string column with their ``length_``."""
    profile_df = value_length_profile(trim_columns(df, [column]), [column])
    return profile_df.select(col("value").alias(column), col("len_").alias("length_"))


def value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's patterns with their ``row_count`` and smallest ``example``.

    A ``pattern`` uses ``A`` for uppercase letters, ``a`` for lowercase and ``9`` for digits.
    """
    value_counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    pattern = mask("value", lit("A"), lit("a"), lit("9"))
    return value_counts.groupBy("column_name", pattern.alias("pattern")).agg(
        F.sum("count").alias("row_count"), F.min("value").alias("example")
    )


def ghost_characters(df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``occurrences`` per string column and invisible ``code_point``."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    # A printable-ASCII prefilter skips most rows much faster than a search for invisible characters.
    candidates_df = unpivot_columns(
        df.filter(~concat_ws("", *string_columns).rlike(r"\A[ -~]*+\z")), string_columns
    )
    invisible_chars = array_distinct(
        regexp_extract_all("value", lit(INVISIBLE_CHAR_PATTERN), 0)
    )
    occurrences = length("value") - length(replace("value", "ghost"))
    return (
        candidates_df.withColumn("ghost", explode(invisible_chars))
        .groupBy("column_name", F.ascii("ghost").alias("code_point"))
        .agg(count("*").alias("row_count"), F.sum(occurrences).alias("occurrences"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile string, numeric and date columns.

    Reports row, null and exact distinct counts, minimum and maximum values, and maximum length.
    """
    values_df = df.select(explode_records(map(_to_sortable, df.schema)))
    value_counts = values_df.groupBy("column_name", "number", "text").count()
    # Add an uncounted placeholder row per column so an empty table still has a profile.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    is_null = col("number").isNull() & col("text").isNull()
    date_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]

    def format_value(number: Column, text: Column) -> Column:
        is_date = col("column_name").isin(date_columns)
        date_value = when(is_date, date_from_unix_date(number.try_cast("int")))
        return coalesce(date_value.cast("string"), number.cast("string"), text)

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            format_value(F.min("number"), F.min("text")).alias("min_value"),
            format_value(F.max("number"), F.max("text")).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def estimated_cardinality(df: DataFrame) -> DataFrame:
    """Return exact ``filled_rows`` and a ``distinct_estimate`` per column, with no row shuffle."""

    def build_stats_expr(name: str) -> str:
        hash_expr = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        return record(
            column_name=string_literal(name),
            filled_rows=f"count({quoted(name)})",
            distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_PRECISION}))",
        )

    return df.agg(explode_records(map(build_stats_expr, df.columns)))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_share`` of the rows, as strings.

    A bounded-size sketch finds the candidates and a second pass counts only those, so the result
    is exact without a full group-by on any column.
    """
    candidates = find_heavy_hitter_candidates(df, columns, min_share / 2)
    candidate_exprs = [
        when(col(name).isin(candidates[name]), col(name).cast("string")).alias(name)
        for name in columns
    ]
    value_counts = (
        unpivot_columns(df.select(*candidate_exprs), columns)
        .groupBy("column_name", "value")
        .count()
    )
    total_rows = F.sum("count").over(Window.partitionBy("column_name"))
    return value_counts.select(
        "column_name",
        "value",
        col("count").alias("row_count"),
        total_rows.alias("total_rows"),
    ).filter(
        col("value").isNotNull() & (col("row_count") / col("total_rows") >= min_share)
    )


def _to_sortable(field: StructField) -> str:
    """Build SQL that encodes a value as a number or string, whichever preserves its sort order."""
    value = quoted(field.name)
    number = "NULL"
    text = "NULL"
    if isinstance(field.dataType, DateType):
        number = f"unix_date({value})"
    elif isinstance(field.dataType, IntegralType):
        number = value
    else:
        text = value
    return record(
        column_name=string_literal(field.name),
        number=f"bigint({number})",
        text=f"string({text})",
    )
