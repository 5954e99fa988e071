"""Helpers for building and combining DataFrames and conforming them to a schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a small single-partition DataFrame without Python workers. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_labels(df: DataFrame, **labels: int | str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def concat_columns(columns: Sequence[str], separator: str, null: str) -> Column:
    """Concatenate column values into one string, without any escaping."""
    return array_join(
        array(*(col(name).cast("string") for name in columns)), separator, null
    )


def find_schema_differences(df: DataFrame, schema: StructType) -> list[str]:
    """Describe each column of ``schema`` that is missing from ``df`` or has a different type."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    return [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Add, reorder, cast and drop columns to match ``schema``, keeping every row.

    Columns are matched by name and new ones are null. A value that cannot be cast fails the job
    instead of becoming null, regardless of the session's ANSI setting.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    select_exprs = []
    for field in schema:
        value = (
            col(field.name)
            if field.name in actual_types
            else lit(None).cast(field.dataType)
        )
        if actual_types.get(field.name, field.dataType) != field.dataType:
            message = (
                f"{field.name} holds a value that is no {field.dataType.simpleString()}"
            )
            value = coalesce(
                value.try_cast(field.dataType),
                when(value.isNotNull(), raise_error(message)),
            )
        select_exprs.append(value.alias(field.name))
    return df.select(*select_exprs)
