"""Helpers for comparing Spark results with other DataFrames, expected rows and DuckDB queries."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def to_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicate counts."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, within float tolerance."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(t), str(t).lower()) for t in relation.types]
        expected_dtypes = list(zip(relation.columns, types, strict=True))
        expected_rows = relation.fetchall()
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows match in any order, within float tolerance."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_non_float_sort_key
    )
    if len(extra) == len(missing):
        mismatches = [
            pair
            for pair in zip(extra, missing, strict=True)
            if not _rows_approx_equal(*pair)
        ]
        extra, missing = [pair[0] for pair in mismatches], [
            pair[1] for pair in mismatches
        ]
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows {extra[:4]}, {len(missing)} missing rows {missing[:4]}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
        for a, b in zip(left, right, strict=True)
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
