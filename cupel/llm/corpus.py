"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from cupel.operators.joins import LookupTable

# Broadcast lookup tables up to this measured size to avoid shuffling the texts.
LOOKUP_BROADCAST_BYTES = 32 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def build_lookup(table: DataFrame, join_keys: str | Sequence[str]) -> LookupTable:
    """Prepare ``table`` for joining to a corpus: broadcast if small enough, otherwise salted."""
    return LookupTable(table, join_keys, worth_bytes=LOOKUP_BROADCAST_BYTES)


def semi_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_df``."""
    return _filter_by_ids(docs, ids_df, "semi")


def anti_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``ids_df``."""
    return _filter_by_ids(docs, ids_df, "anti")


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    packed_df = docs.select("doc_id", struct("*").alias("row"))
    return (
        build_lookup(ids_df.select("doc_id").distinct(), "doc_id")
        .join(packed_df, how)
        .select("row.*")
    )
