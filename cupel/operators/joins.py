"""Skew-resistant joins for tables with hot keys."""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    last,
    lit,
    right,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType

from cupel.functions.measures import total
from cupel.functions.sql import quoted
from cupel.operators.skew import is_hot_key_from_counts, is_hot_key, salt, salt_count
from cupel.sources.scratch import checkpoint, materialize_and_count

_BYTES_PER_FIELD = 8

# Use a shuffle hash join up to this build-side size per task, and a sort-merge join above it.
_HASHED_BYTES_PER_TASK = 64 << 20

# Bloom filters use one 64-bit word for every few keys, capped so they can always be broadcast.
_TABLE_BYTES_PER_FILTER_WORD = 128
_MAX_FILTER_WORDS = 1 << 20
_FILTER_BITS_PER_KEY = 4


class LookupTable:
    """A lookup table with one or a few rows per key, prepared for joins to much larger tables.

    The table is materialized once and its size is estimated. If it fits the session's broadcast
    threshold, it is broadcast to avoid shuffling the large side. Otherwise a salted shuffle join
    spreads the large side's hot keys across all partitions and replicates their lookup rows.

    ``counted_by`` names a column holding the large side's row count per key, which avoids a scan
    for hot keys. ``worth_bytes`` raises the broadcast threshold when the large side is unusually
    expensive to shuffle; it has no effect if the session has disabled broadcasts.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: str | Sequence[str],
        counted_by: str | None = None,
        worth_bytes: int = 0,
    ) -> None:
        self._keys = [keys] if isinstance(keys, str) else list(keys)
        self._counted_by = counted_by
        self._worth_bytes = worth_bytes
        self.table, self._bytes = materialize_and_count(
            checkpoint, table, total(_estimate_row_bytes(table))
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table qualifies for a broadcast join."""
        threshold = _get_broadcast_threshold(self.table.sparkSession)
        return threshold >= 0 and self._bytes <= max(threshold, self._worth_bytes)

    def join(
        self, df: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

        Hot key detection scans the join key columns. If ``df`` is expensive to compute, pass a
        cheaper DataFrame with a similar key distribution as ``like``.
        """
        if self.is_broadcast:
            return df.join(broadcast(self.table), self._keys, how)

        if self._counted_by:
            is_hot = is_hot_key_from_counts(self.table, self._keys, self._counted_by)
        else:
            is_hot = is_hot_key(df if like is None else like, self._keys)
        max_salt = when(is_hot, salt_count(df) - 1).otherwise(0)
        salted_df = df.withColumn("_salt", when(is_hot, salt(df)).otherwise(0))
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        use_hash_join = self._bytes <= _HASHED_BYTES_PER_TASK * salt_count(df)
        hinted_df = replicated_df.hint("shuffle_hash" if use_hash_join else "merge")
        return salted_df.join(hinted_df, [*self._keys, "_salt"], how).drop("_salt")

    def sift(self, df: DataFrame, how: str) -> DataFrame:
        """Run a ``semi`` or ``anti`` :meth:`join`, optimized for when few rows of ``df`` match.

        If the table is too large to broadcast, a Bloom filter on its keys rules out most rows
        before the shuffle. The remaining candidates are joined, so the result is exact.
        """
        broadcast_enabled = _get_broadcast_threshold(self.table.sparkSession) >= 0
        key_types_match = (
            df.select(*self._keys).dtypes == self.table.select(*self._keys).dtypes
        )
        if self.is_broadcast or not (broadcast_enabled and key_types_match):
            return self.join(df, how)

        bloom_df, word_index, mask = self._bloom_filter
        probed_df = df.withColumn("_word", word_index).join(
            broadcast(bloom_df), "_word", "left"
        )
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates_df, unmatched_df = (
            probed_df.filter(c).drop("_word", "_bits")
            for c in (might_match, ~might_match)
        )
        joined_df = self.join(candidates_df, how, like=df)
        return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df

    @cached_property
    def _bloom_filter(self) -> tuple[DataFrame, Column, Column]:
        """The Bloom filter (``_word``, ``_bits``), and the word index and bit mask to probe it."""
        num_words = min(
            self._bytes // _TABLE_BYTES_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS
        )
        key_hash = xxhash64(*self._keys)
        shifted_hashes = (
            shiftright(key_hash, 6 * n) for n in range(_FILTER_BITS_PER_KEY)
        )
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, shifted_hashes)
        )
        word_index = shiftrightunsigned(key_hash, 6 * _FILTER_BITS_PER_KEY) % num_words
        bloom_df = self.table.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return checkpoint(bloom_df), word_index, mask


class IdBitmap:
    """A bitmap of the integer IDs in a table's ``key`` column, backed by a :class:`LookupTable`.

    Each row packs up to 64 consecutive IDs, so much larger sets can be broadcast. Sparse IDs take
    one row each and fall back to a shuffle join when the bitmap exceeds the broadcast threshold.
    """

    def __init__(
        self, table: DataFrame, key: str, into: str, worth_bytes: int = 0
    ) -> None:
        id_col = col(key).cast("bigint")
        self._into = into
        self._word = shiftright(id_col, 6).alias("_word")
        self._bit = _bit_mask(id_col)
        bitmap_df = table.groupBy(self._word).agg(
            bit_or(self._bit).alias("_bits"), count(key).alias("_ids")
        )
        self._words = LookupTable(bitmap_df, "_word", worth_bytes=worth_bytes)

    @property
    def has_repeats(self) -> bool:
        """Whether the source table contains duplicate IDs."""
        return not self._words.table.filter(bit_count("_bits") < col("_ids")).isEmpty()

    def join(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add the boolean column ``into`` to ``df``, flagging rows whose key is in the bitmap."""
        word_indices_df = (df if like is None else like).select(self._word)
        joined_df = self._words.join(df.select("*", self._word), like=word_indices_df)
        is_member = zeroifnull(col("_bits").bitwiseAND(self._bit)) != 0
        return joined_df.withColumn(self._into, is_member).drop(
            "_word", "_bits", "_ids"
        )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    counted_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, using a single-use :class:`LookupTable`."""
    return LookupTable(table, keys, counted_by).join(df, how)


def join_lookups(
    df: DataFrame,
    tables: Iterable[LookupTable | IdBitmap],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to several lookups without executing earlier joins to detect hot keys."""
    joined_df = df
    for table in tables:
        joined_df = table.join(joined_df, like=df if like is None else like)
    return joined_df


def as_of_join(
    events_df: DataFrame, versions_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each event to the latest version of its key on or before the event date.

    Both sides are unioned into one timeline per key, which avoids join fan-out. Pass at most one
    row per key and date on each side, so the date range bounds the size of every window
    partition, even for hot keys.
    """
    value_cols = [name for name in versions_df.columns if name not in (key, date_col)]
    timeline_df = events_df.withColumn("_is_event", lit(True)).unionByName(
        versions_df.select(key, date_col, struct(*value_cols).alias("_version")),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, asc_nulls_first("_is_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    valid_version = when(
        col(key).isNotNull() & col(date_col).isNotNull(), col("_version")
    )
    return (
        timeline_df.withColumn(
            "_version", last(valid_version, ignorenulls=True).over(running_window)
        )
        .filter("_is_event")
        .select(*events_df.columns, "_version.*")
    )


def longest_suffix_join(
    df: DataFrame, text: Column, suffixes_df: DataFrame
) -> DataFrame:
    """Join each distinct row of ``df`` to the longest suffix of ``text`` in ``suffixes_df``.

    ``suffixes_df`` must have one column. The output column has the same name and is null if no
    suffix matches. Extracting one candidate per distinct suffix length allows an equi-join.
    """
    (suffix_col,) = suffixes_df.columns
    lookup = LookupTable(
        suffixes_df.dropna().distinct().withColumn("_length", F.length(suffix_col)),
        suffix_col,
    )
    lengths = lookup.table.agg(collect_set("_length")).first()[0]
    candidate_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= F.length(text)
    )
    candidates_df = df.withColumn("_cut", explode_outer(candidate_lengths)).withColumn(
        suffix_col, right(text, col("_cut"))
    )
    longest_df = (
        lookup.join(candidates_df)
        .groupBy(*df.columns)
        .agg(F.max("_length").alias("_length"))
    )
    match = when(col("_length").isNotNull(), right(text, col("_length")))
    return longest_df.select(*df.columns, match.alias(suffix_col))


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``number``."""
    bit_index = number.bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _estimate_row_bytes(df: DataFrame) -> Column:
    size_exprs = [f"{_BYTES_PER_FIELD * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(f"ifnull(octet_length(string({quoted(field.name)})), 0)")
    return expr(" + ".join(size_exprs))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the AQE broadcast threshold in bytes, falling back to the static threshold."""
    static_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = spark.conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", static_threshold
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
