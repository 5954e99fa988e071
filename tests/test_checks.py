"""Tests for the data quality check and profiling operators, using handwritten rows."""

from datetime import date

import pytest

from cupel.conventions import CleansingMode
from cupel.operators import checks, profiling
from cupel.operators.shaping import conform_schema
from cupel.schemas import BIGINT, DATE, TEXT, columns
from tests.compare import to_multiset


@pytest.fixture
def texts(frame):
    return lambda *values: frame([(value,) for value in values], "text string")


def test_single_null_key_is_a_violation(frame):
    ids_df = frame([(1,), (1,), (2,), (None,)], "id int")
    assert to_multiset(checks.find_key_violations(ids_df, ["id"])) == to_multiset(
        [(1, 2), (None, 1)]
    )
    assert to_multiset(checks.drop_null_keys(ids_df, ["id"])) == to_multiset(
        [(1,), (1,), (2,)]
    )


def test_only_corrected_mode_finds_trailing_spaces(texts):
    names_df = texts(" Ann", "Ann ", "  ", "\tAnn", "", None)
    assert to_multiset(checks.find_untrimmed(names_df, "text")) == to_multiset(
        [(" Ann",)]
    )
    untrimmed_df = checks.find_untrimmed(names_df, "text", mode=CleansingMode.CORRECTED)
    assert to_multiset(untrimmed_df) == to_multiset([(" Ann",), ("Ann ",), ("  ",)])


def test_suffix_match_is_literal_and_case_insensitive(texts):
    matched_df = checks.find_by_suffix(
        texts("NASK_1 ", "k_1", "KX1", "K_12", None), "text", "k_1"
    )
    assert to_multiset(matched_df) == to_multiset([("NASK_1 ",), ("k_1",)])


def test_date_range_bounds_are_inclusive(frame):
    dates_df = frame(
        [(None,), *((date(2020, 1, day),) for day in range(1, 5))], "day date"
    )
    invalid_df = checks.find_out_of_range(
        dates_df, "day", date(2020, 1, 2), date(2020, 1, 3)
    )
    assert to_multiset(invalid_df) == to_multiset(
        [(date(2020, 1, 1),), (date(2020, 1, 4),)]
    )


def test_length_counts_characters_excluding_trailing_spaces(texts):
    invalid_df = checks.find_length_mismatches(
        texts("ab", "a🌲 ", " ab", "ab\r", " ", None), "text", 2
    )
    assert to_multiset(invalid_df) == to_multiset([(" ab", 3), ("ab\r", 3), (" ", 0)])


def test_values_are_grouped_ignoring_case_and_padding(texts):
    df = texts("Yes", "yes ", "Yes\r", " Yes", "", " ", None)
    assert to_multiset(
        profiling.profile_distinct_values(df, ["text"]).drop("column_name")
    ) == to_multiset([("Yes", 2), ("Yes\r", 1), (" Yes", 1), ("", 2), (None, 1)])
    assert to_multiset(profiling.profile_trimmed_values(df, "text")) == to_multiset(
        [("Yes", 3), ("Yes\r", 4), ("", 0), (None, None)]
    )


def test_invisible_characters_are_counted_by_row_and_by_occurrence(texts):
    counts_df = profiling.ghost_characters(texts("a\r\r", "\r\xa0", "a b", "¡", None))
    assert to_multiset(counts_df) == to_multiset(
        [("text", 13, 2, 3), ("text", 160, 1, 1)]
    )


def test_profile_min_and_max_use_numeric_ordering(frame):
    profile_df = profiling.column_profile(
        frame([(9,), (10,), (10,), (None,)], "n bigint")
    )
    assert to_multiset(profile_df) == to_multiset([("n", 4, 1, 2, "9", "10", None)])


def test_heavy_hitters_are_exact_regardless_of_partitioning(frame):
    values = [*range(9700), *[-1] * 100, *[-2] * 99, *[None] * 101]
    df = frame([(value,) for value in values], "n int")
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert to_multiset(
            profiling.find_heavy_hitters(partitioned_df, ["n"], 0.01)
        ) == to_multiset([("n", "-1", 100, 10_000)])


def test_conform_schema_adds_reorders_casts_and_drops_columns(frame):
    df = frame(
        [("7", "a", "x"), (None, "b", "y")], "id string, name string, old string"
    )
    conformed_df = conform_schema(df, columns(name=TEXT, day=DATE, id=BIGINT))
    assert conformed_df.dtypes == [
        ("name", "string"),
        ("day", "date"),
        ("id", "bigint"),
    ]
    assert to_multiset(conformed_df) == to_multiset([("a", None, 7), ("b", None, None)])
