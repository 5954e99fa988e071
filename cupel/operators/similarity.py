"""An exact self-join on edit distance that avoids comparing all pairs.

If a string is split into ``max_edits + 1`` segments, at least one appears unchanged in any match,
near its original position (Li et al., "Pass-Join", 2011). Strings are therefore compared only
within buckets that share a segment. The same holds for the remainder of both strings, so an
oversized bucket, such as that of a common first name, is split again on the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cupel.functions.measures import integer_divide
from cupel.operators.checks import drop_null_keys
from cupel.operators.joins import join_lookup
from cupel.operators.shaping import union_all
from cupel.sources.scratch import checkpoint, materialize_and_count, scratch_table

LARGE_BUCKET_THRESHOLD = 256

# IDs with identical text are hashed into this many tiles, which are joined separately.
_NUM_TILES = 64


def find_similar_pairs(
    df: DataFrame,
    id_column: str,
    text_column: str,
    blocking_keys: Sequence[str],
    max_edits: int,
    bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ID pairs that match on ``blocking_keys`` and whose texts are within ``max_edits``.

    IDs must be unique. The result has the smaller ID as ``id_a``, the larger as ``id_b``, and the
    Levenshtein ``distance`` between their texts.
    """
    records_df = checkpoint(
        drop_null_keys(df, [id_column, text_column, *blocking_keys]).select(
            col(id_column).alias("id"),
            struct(lit(0), *blocking_keys).alias("block"),
            col(text_column).alias("text"),
            pmod(F.hash(id_column), lit(_NUM_TILES)).alias("tile"),
        )
    )
    distinct_texts = records_df.groupBy("block", "text").agg(
        bit_or(expr("shiftleft(1L, tile)")).alias("tiles"), count("*").alias("ids")
    )
    entry = struct("block", "text", "tiles")
    exact_matches = distinct_texts.filter(col("ids") > 1).select(
        entry.alias("a"), entry.alias("b"), lit(0).alias("distance")
    )
    fuzzy_matches = _find_similar_texts(
        distinct_texts.select(entry.alias("entry")), max_edits, bucket_threshold
    )
    pairs = exact_matches.union(fuzzy_matches)
    for side in ("a", "b"):
        pairs = _expand_to_ids(pairs, side, records_df)
    return pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"), "distance"
    )


def _find_similar_texts(
    entries: DataFrame, max_edits: int, bucket_threshold: int
) -> DataFrame:
    """Return the pairs ``a``, ``b`` of distinct entries whose texts are within ``max_edits``."""
    # Each entry probes for candidates that are ``surplus`` characters shorter than itself.
    length = F.length("entry.text")
    pending_df = entries.withColumn(
        "surplus", explode(sequence(lit(0), least(length, lit(max_edits))))
    ).withColumns(
        {
            "rest": col("entry.text"),
            "bucket": xxhash64("entry.block", length - col("surplus")),
            "in_place": col("surplus") == 0,
        }
    )
    is_splittable = F.length("rest") - col("surplus") > max_edits
    needs_split = (col("entries") > bucket_threshold) & is_splittable

    match_dfs, has_pending = [], True
    while has_pending:
        segmented_df = _bucket_by_segment(pending_df, max_edits)
        buckets = (
            segmented_df.groupBy("bucket")
            .agg(count("*").alias("entries"), F.max("in_place").alias("anchored"))
            .filter((col("entries") > 1) & col("anchored"))
        )
        candidates = join_lookup(
            segmented_df,
            buckets.drop("anchored"),
            "bucket",
            "inner",
            counted_by="entries",
        )
        candidates, has_pending = materialize_and_count(
            scratch_table, candidates, count_if(needs_split)
        )
        match_dfs.append(
            _compare_within_buckets(candidates.filter(~needs_split), max_edits)
        )
        pending_df = candidates.filter(needs_split).drop("entries").distinct()
    return union_all(match_dfs).distinct()


def _bucket_by_segment(pending_df: DataFrame, max_edits: int) -> DataFrame:
    """Move each candidate segment out of ``rest`` and into the bucket key.

    The first matching segment is preceded by as many edits as segments, which bounds its shift.
    ``in_place`` marks the segments of the shorter text in a pair.
    """
    num_segments = max_edits + 1
    segment_shifts = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("segment")
    shift = col("shift")
    remainder = col("rest")
    shorter_length = F.length(remainder) - col("surplus")
    start = integer_divide(shorter_length * segment, num_segments)
    end = integer_divide(shorter_length * (segment + 1), num_segments)
    segments_df = (
        pending_df.select("*", inline(array(*segment_shifts)))
        .filter(F.abs(col("surplus") - shift) <= max_edits - segment)
        .withColumns(
            {"at": (start + shift).cast("int"), "size": (end - start).cast("int")}
        )
    )
    offset, size = col("at"), col("size")
    return segments_df.filter(
        (offset >= 0) & (offset + size <= F.length(remainder))
    ).select(
        "entry",
        "surplus",
        overlay(remainder, lit(""), offset + 1, size).alias("rest"),
        xxhash64("bucket", segment, remainder.substr(offset + 1, size)).alias("bucket"),
        (col("in_place") & (shift == 0)).alias("in_place"),
    )


def _compare_within_buckets(bucketed_df: DataFrame, max_edits: int) -> DataFrame:
    shorter_df = bucketed_df.filter("in_place").select(
        "bucket", col("entry").alias("a")
    )
    longer_df = bucketed_df.select("bucket", "surplus", col("entry").alias("b"))
    is_canonical_order = (col("surplus") > 0) | (col("a.text") < col("b.text"))
    return (
        shorter_df.join(longer_df.hint("merge"), "bucket")
        .filter(is_canonical_order & (col("a.block") == col("b.block")))
        .select("a", "b", levenshtein("a.text", "b.text", max_edits).alias("distance"))
        .filter(col("distance") >= 0)
    )


def _expand_to_ids(pairs: DataFrame, side: str, records_df: DataFrame) -> DataFrame:
    """Expand the entry in the ``side`` column into one row per ID."""
    tiled_df = pairs.select(
        "*",
        f"{side}.block",
        f"{side}.text",
        explode(sequence(lit(0), lit(_NUM_TILES - 1))).alias("tile"),
    ).filter(getbit(f"{side}.tiles", "tile") == 1)
    joined_df = tiled_df.join(records_df, ["block", "text", "tile"])
    return joined_df.withColumn(side, col("id")).select(*pairs.columns)
