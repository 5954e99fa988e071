"""Tests that skew-resistant joins match plain joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id, when

from cupel.operators.joins import as_of_join, longest_suffix_join, join_lookup
from tests.compare import to_multiset, get_physical_plan


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_broadcast_and_shuffle_lookups_match_plain_join(frame, spark, unassisted, how):
    keys = [*range(300), *[7] * 200, *[None] * 100, *[-1] * 100]
    lookup_rows = [
        (None, "null"),
        (7, "again"),
        *((key, str(key)) for key in range(0, 400, 7)),
    ]
    for session in (spark, unassisted):
        df = frame([(key,) for key in keys], "key int", session).repartition(8)
        lookup_df = frame(lookup_rows, "key int, label string", session)
        assert to_multiset(join_lookup(df, lookup_df, "key", how)) == to_multiset(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(("width", "broadcast"), [(10, True), (2000, False)])
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, width, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    session.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    lookup_df = session.range(100).withColumn("text", repeat(lit("x"), width))
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(join_lookup(session.range(10**6), lookup_df, "id"))
    ) == broadcast


@pytest.mark.parametrize("hot_key", [5, None])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(unassisted, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    skewed_df = unassisted.range(0, 16_000, numPartitions=16).select(key.alias("id"))
    joined_df = join_lookup(
        skewed_df, unassisted.range(16_000).withColumn("label", col("id")), "id"
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("label")
    )
    assert (
        max(partition.rows for partition in partition_counts_df.collect())
        < 16_000 * 0.3
    )


def test_lookup_too_large_to_hash_falls_back_to_sort_merge_join(
    unassisted, monkeypatch
):
    df = unassisted.range(50)
    lookup_df = unassisted.range(0, 100, 2)
    assert "ShuffledHashJoin" in get_physical_plan(join_lookup(df, lookup_df, "id"))
    monkeypatch.setattr("cupel.operators.joins._HASHED_BYTES_PER_TASK", 10)
    joined_df = join_lookup(df, lookup_df, "id", "inner")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert joined_df.count() == 25


def test_as_of_join_matches_latest_version_on_or_before_event(frame):
    rng = random.Random(2)
    key_day_pairs = [
        (key, day) for key in (None, "a", "b", "c") for day in (None, *range(12))
    ]
    events = rng.sample(key_day_pairs, 40)
    versions = [
        (*pair, rng.choice([None, 1, 2, 3])) for pair in rng.sample(key_day_pairs, 16)
    ]

    def get_expected_cost(key, day):
        dated_versions = [v for v in versions if None not in (key, day, v[1])]
        candidates = [v for v in dated_versions if v[0] == key and v[1] <= day]
        return (
            max(candidates, key=lambda version: version[1])[2] if candidates else None
        )

    joined_df = as_of_join(
        frame(events, "key string, day int"),
        frame(versions, "key string, day int, cost int"),
        "key",
        "day",
    )
    assert to_multiset(joined_df) == to_multiset(
        (*event, get_expected_cost(*event)) for event in events
    )


def test_suffix_join_selects_longest_match(frame):
    long_suffix = "x" * 3000
    expected = {
        "NAS01": "S01",
        "01": "01",
        "2": None,
        "": None,
        "a%": "%",
        f"y{long_suffix}": long_suffix,
    }
    suffixes = [
        ("1",),
        ("01",),
        ("01",),
        ("S01",),
        ("%",),
        ("_",),
        (long_suffix,),
        (None,),
    ]
    texts_df = frame([(text,) for text in expected], "text string")
    matched_df = longest_suffix_join(
        texts_df, col("text"), frame(suffixes, "suffix string")
    )
    assert to_multiset(matched_df) == to_multiset(expected.items())
