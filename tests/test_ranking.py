"""Tests for running totals and derived operators, with groups that span many partitions."""

import random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cupel.operators.ranking import (
    compute_exact_medians,
    with_row_numbers,
    with_quantile_scores,
    with_running_totals,
)
from tests.compare import to_multiset

SCHEMA = "id int, team string, points int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    teams = [None, None, "hot", "hot", "hot", "hot", *"abc"]
    random_rows = [
        (n, rng.choice(teams), rng.choice([0, 0, rng.randint(-50, 50)]))
        for n in range(600)
    ]
    return [*random_rows, (600, "alone", 4), (601, "two", 1), (602, "two", 2)]


def test_running_totals_match_window_function(frame, unassisted, rows):
    df = frame(rows, SCHEMA, unassisted)
    order_by = [desc("points"), "id"]
    team_window = Window.partitionBy("team")
    points_sum = F.sum("points")
    expected_df = df.select(
        "*",
        points_sum.over(team_window.orderBy(*order_by)),
        points_sum.over(team_window),
    )
    assert to_multiset(
        with_running_totals(df, order_by, {"points": col("points")}, ["team"])
    ) == to_multiset(expected_df)


def test_rows_are_numbered_without_gaps(frame, unassisted, rows):
    numbered_df = with_row_numbers(
        frame(rows, SCHEMA, unassisted), [desc("id")], into="position"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (*row, len(rows) - row[0]) for row in rows
    )


def test_medians_are_exact(frame, unassisted, rows):
    df = frame([*rows, (999, "hot", None)], SCHEMA, unassisted)
    expected = {team: median(r[2] for r in rows if r[1] == team) for _, team, _ in rows}
    assert (
        dict(compute_exact_medians(df, ["team"], "points", into="median").collect())
        == expected
    )


def test_tied_values_get_equal_quantile_scores(frame, unassisted, rows):
    scored_df = with_quantile_scores(
        frame(rows, SCHEMA, unassisted), {"score": col("points")}, levels=5
    )
    assert to_multiset(scored_df) == to_multiset(
        (*row, 1 + 5 * sum(other[2] < row[2] for other in rows) // len(rows))
        for row in rows
    )
