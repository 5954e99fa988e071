"""Tests for selecting the latest record version and deriving validity intervals."""

import random
from datetime import date

from pyspark.sql import Window
from pyspark.sql.functions import col, lead

from cupel.operators.versions import (
    close_intervals,
    get_latest_per_key,
    with_next_start,
)
from tests.compare import to_multiset


def test_returns_entire_latest_row_and_breaks_ties_on_remaining_columns(frame):
    earlier_date = date(2020, 1, 1)
    later_date = date(2020, 3, 1)
    rows = [
        (1, "z", earlier_date),
        (1, None, later_date),
        (1, "y", None),
        (2, "a", None),
        (2, "b", None),
    ]
    versions_df = frame(rows + [(2, None, None)], "id int, name string, day date")
    latest_df = get_latest_per_key(
        versions_df, ["id"], ["day"], rank_as="rank", count_as="seen"
    )
    assert to_multiset(latest_df) == to_multiset(
        [(1, None, later_date, 1, 3), (2, "b", None, 1, 3)]
    )


def test_intervals_end_one_day_before_next_start(frame):
    rows = [
        ("a", 1, date(2019, 1, 1)),
        ("a", 2, date(2020, 3, 1)),
        ("a", 3, date(2020, 3, 1)),
    ]
    versions_df = frame(rows, "key string, id int, start date")
    intervals_df = close_intervals(versions_df, col("key"), "start", "end", ["id"])
    assert dict(intervals_df.select("id", "end").collect()) == {
        1: date(2020, 2, 29),
        2: date(2020, 2, 29),
        3: None,
    }


def test_salted_next_start_matches_window_lead_for_hot_key(frame, unassisted):
    rng = random.Random(1)
    start_dates = [None, *(date(2024, 1, day) for day in range(1, 9))]
    keys = [None, "a", "a", "b"]
    rows = [
        (rng.choice(keys), rng.randrange(5), rng.choice(start_dates))
        for _ in range(400)
    ]
    rows += [("a", 9, start_dates[-1])] * 200
    versions_df = frame(rows, "key string, id int, start date", unassisted).repartition(
        11
    )
    expected_next_start = lead("start").over(
        Window.partitionBy("key").orderBy("start", "id")
    )
    salted_df = with_next_start(versions_df, col("key"), "start", ["id"], into="next")
    assert to_multiset(salted_df) == to_multiset(
        versions_df.withColumn("next", expected_next_start)
    )
