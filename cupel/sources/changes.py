"""Merge-on-read support: combine a base table with the numbered changesets written after it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from cupel.operators.joins import LookupTable
from cupel.operators.shaping import union_all

CHANGE_NO = "change_no"
_IS_TOMBSTONE = "is_removal"


def build_changeset(
    change_no: int, upserts: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Build a changeset from the rows in ``upserts`` and a tombstone per key in ``deletes``."""
    tombstones = (
        [] if deletes is None else [deletes.withColumn(_IS_TOMBSTONE, lit(True))]
    )
    changeset = union_all([upserts.withColumn(_IS_TOMBSTONE, lit(False)), *tombstones])
    return changeset.withColumn(CHANGE_NO, lit(change_no))


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's rows from its latest changeset, or from ``base`` if it is unchanged.

    Key matching is null-safe.
    """
    key = struct(*keys).alias("_key")
    change_range = F.min(CHANGE_NO).alias("_first"), F.max(CHANGE_NO).alias("_latest")
    changed_keys = LookupTable(changes.groupBy(key).agg(*change_range), "_key")
    unchanged = changed_keys.sift(base.select("*", key), "anti")
    upserts = changes.filter(~col(_IS_TOMBSTONE)).select("*", key)
    if changed_keys.is_broadcast:
        current = changed_keys.join(upserts, "inner").filter(
            col(CHANGE_NO) == col("_latest")
        )
    else:
        prior_change_no = explode(sequence("_first", col("_latest") - 1)).alias(
            CHANGE_NO
        )
        superseded = changed_keys.table.filter("_first < _latest").select(
            "_key", prior_change_no
        )
        current = LookupTable(superseded, superseded.columns).sift(upserts, "anti")
    return unchanged.select(*base.columns).union(current.select(*base.columns))
