"""Tests that reading a table shuffles at most its changed rows, regardless of changeset size."""

from cupel.sources.changes import build_changeset, apply_changes
from tests.compare import to_multiset
from tests.plan_metrics import count_shuffled_rows

ROW_SCHEMA = "key bigint, version int"


def test_changeset_above_broadcast_threshold_does_not_shuffle_base_table(frame, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1KB")
    keys_by_version = [
        [None, *range(20_000)],
        [None, *range(0, 21_000, 100)],
        range(0, 21_000, 300),
        [None, *range(0, 21_000, 200)],
    ]
    base_df, v1_df, v2_df, v3_df = (
        frame([(key, version) for key in keys] * 2, ROW_SCHEMA, session)
        for version, keys in enumerate(keys_by_version)
    )
    deletes_df = frame([(7,), (100,)], "key bigint", session)
    changes_df = (
        build_changeset(1, v1_df)
        .union(build_changeset(2, v2_df, deletes_df))
        .union(build_changeset(3, v3_df))
    )
    latest_versions = {
        key: version for version, keys in enumerate(keys_by_version) for key in keys
    }
    del latest_versions[7], latest_versions[100]

    current_df = apply_changes(base_df, changes_df, ["key"])
    assert to_multiset(current_df) == to_multiset([*latest_versions.items()] * 2)
    assert count_shuffled_rows(current_df) < 40_000 / 10
