"""Assign ids to the words and bigrams of two corpora, keeping the vocabulary distributed.

The head of the vocabulary (its most frequent words) has the lowest ids and is broadcast. Only tail
words are looked up by join, so the joins have no hot keys. A bigram is encoded as a single
integer, its ``gram``: ``context * n_ids + word``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from cupel.llm.batches import (
    Batches,
    hash_strings,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    split_words,
)
from cupel.llm.bigram_models import MODEL_NAMES
from cupel.llm.parcels import pack_integers, unpack_integers
from cupel.operators.skew import salt_count
from cupel.sources.scratch import scratch_table, temporary_table

# Reserved ids for text boundaries and out-of-vocabulary words. Vocabulary ids follow.
BOUNDARY, UNKNOWN, RESERVED_IDS = range(3)

# Target texts are counted but not scored, so all their blocks share this id.
TARGET_BLOCK = -1

# Use a shuffle hash join up to this many build-side rows per task, and a sort-merge join above it.
_MAX_HASH_JOIN_ROWS_PER_TASK = 1_000_000

# monotonically_increasing_id() stores the partition id above this many low bits.
_POSITION_BITS = 33

_INT64 = np.iinfo(np.int64)


class WordTable(NamedTuple):
    """The ``id`` and ``hash`` of head and tail words, and the per-corpus ``counts`` of each id."""

    head: DataFrame
    tail: DataFrame
    counts: DataFrame
    n_head_ids: int
    n_ids: int


class EncodedBlock(NamedTuple):
    """A few megabytes of encoded texts, with their ``grams`` concatenated in order."""

    number: int
    doc_ids: pa.Array
    n_tokens: np.ndarray
    grams: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The index of each gram's text within the block."""
        return np.repeat(np.arange(len(self.n_tokens)), self.n_tokens)


def count_words(
    target: DataFrame, texts: DataFrame, min_count: int, head_size: int
) -> WordTable:
    """Build the vocabulary of words that occur at least ``min_count`` times.

    The head holds at most ``head_size`` words.
    """

    def count_chunks(chunks: Batches) -> Batches:
        for chunk in chunks:
            hashes, codes, rows = _hash_words(chunk["text"])
            counts = np.append(np.bincount(codes), np.count_nonzero(np.bincount(rows)))
            yield pa.record_batch({"hash": np.append(hashes, BOUNDARY), "n": counts})

    sums = [zeroifnull(F.sum(model)).alias(model) for model in MODEL_NAMES]
    partial_counts = map_chunks(
        target, count_chunks, "hash long, target long"
    ).unionByName(
        map_chunks(texts, count_chunks, "hash long, background long"),
        allowMissingColumns=True,
    )
    word_counts = scratch_table(partial_counts.groupBy("hash").agg(*sums))

    frequency = col("target") + col("background")
    is_boundary = col("hash") == BOUNDARY
    in_vocab = (frequency >= min_count) & ~is_boundary
    vocab = word_counts.filter(in_vocab)
    in_head = frequency > _max_tail_count(
        vocab.groupBy(frequency).count().collect(), head_size
    )
    head, n_head_ids = _assign_ids(vocab.filter(in_head), RESERVED_IDS)
    tail, n_ids = _assign_ids(vocab.filter(~in_head), n_head_ids)
    if n_ids > math.isqrt(_INT64.max):
        raise OverflowError(
            f"The bigrams of {n_ids} words cannot be numbered in 64 bits"
        )

    reserved_id = (
        when(is_boundary, BOUNDARY).otherwise(UNKNOWN).cast("bigint").alias("id")
    )
    reserved_counts = word_counts.filter(~in_vocab).groupBy(reserved_id).agg(*sums)
    counts = reserved_counts.unionByName(head.union(tail).drop("hash"))
    return WordTable(head, tail, counts, n_head_ids, n_ids)


def encode(target: DataFrame, texts: DataFrame, vocab: WordTable) -> DataFrame:
    """Encode texts as one row per ``block``, with ``doc_ids``, ``n_tokens`` and packed ``ids``.

    The end of a text counts as a word. Words outside the head get temporary block-local ids,
    which a join then resolves with one lookup per distinct word per block.
    """
    n_ids, n_head_ids = vocab.n_ids, vocab.n_head_ids
    head_table = vocab.head.select("id", "hash").toArrow().sort_by("id")
    head_broadcast = texts.sparkSession.sparkContext.broadcast(
        head_table["hash"].to_numpy()
    )

    def encode_head(chunks: Batches) -> Batches:
        for chunk in chunks:
            hashes, codes, rows = _hash_words(chunk["text"])
            indices, in_head = find_indices(head_broadcast.value, hashes)
            ids = np.where(
                in_head, indices + RESERVED_IDS, n_head_ids + np.cumsum(~in_head) - 1
            )
            n_words = np.bincount(rows, minlength=len(chunk))
            end_offsets = np.cumsum(n_words)[n_words > 0]
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(chunk["doc_id"], [len(chunk)]),
                    "n_tokens": to_list_array(n_words + (n_words > 0), [len(chunk)]),
                    "ids": [
                        pack_integers(np.insert(ids[codes], end_offsets, BOUNDARY))
                    ],
                    "tail": to_list_array(
                        hashes[~in_head], [np.count_nonzero(~in_head)]
                    ),
                }
            )

    def resolve_tail_ids(batches: Batches) -> Batches:
        for batch in batches:
            resolved = []
            for packed, tail_mapping in zip(batch["ids"], batch["answer"], strict=True):
                local_ids = unpack_integers(packed.as_py())
                id_map = np.arange(local_ids.max(initial=0) + 1)
                id_map[n_head_ids:] = UNKNOWN
                if tail_mapping.is_valid:
                    indices, global_ids = np.divmod(
                        tail_mapping.values.to_numpy(), n_ids
                    )
                    id_map[n_head_ids + indices] = global_ids
                resolved.append(pack_integers(id_map[local_ids]))
            passthrough = batch.select(["block", "doc_ids", "n_tokens"])
            yield passthrough.append_column("ids", pa.array(resolved, pa.binary()))

    fields = "doc_ids array<long>, n_tokens array<long>, ids binary"
    scored_blocks, target_blocks = (
        map_chunks(df, encode_head, f"{fields}, tail array<long>").withColumn(
            "scored", lit(flag)
        )
        for df, flag in ((texts, True), (target, False))
    )
    blocks = scored_blocks.union(target_blocks).withColumn(
        "block", monotonically_increasing_id()
    )
    block_id = when(col("scored"), col("block")).otherwise(TARGET_BLOCK).alias("block")
    mapping_entry = col("place").cast("bigint") * n_ids + col("id")
    with temporary_table(blocks) as staged_blocks:
        tail_mappings = (
            staged_blocks.select("block", posexplode("tail").alias("place", "hash"))
            .join(
                with_shuffle_join_hint(
                    vocab.tail.select("hash", "id"), n_ids - n_head_ids
                ),
                "hash",
            )
            .groupBy("block")
            .agg(collect_list(mapping_entry).alias("answer"))
        )
        joined = staged_blocks.join(
            tail_mappings.hint("merge"), "block", "left"
        ).select(block_id, "doc_ids", "n_tokens", "ids", "answer")
        return scratch_table(
            joined.mapInArrow(resolve_tail_ids, f"block long, {fields}")
        )


def iter_blocks(encoded: Batches, n_ids: int) -> Iterator[EncodedBlock]:
    """Unpack a partition of :func:`encode` output, yielding one block at a time."""
    for batch in encoded:
        for block_id, doc_ids, n_tokens, packed in zip(*batch.columns, strict=True):
            ids = unpack_integers(packed.as_py())
            grams = np.roll(ids, 1) * n_ids + ids
            yield EncodedBlock(
                block_id.as_py(), doc_ids.values, n_tokens.values.to_numpy(), grams
            )


def with_shuffle_join_hint(table: DataFrame, n_rows: int) -> DataFrame:
    """Hint a shuffle hash join if ``table`` is small enough per task, else a sort-merge join."""
    can_hash_join = n_rows <= _MAX_HASH_JOIN_ROWS_PER_TASK * salt_count(table)
    return table.hint("shuffle_hash" if can_hash_join else "merge")


def find_indices(
    value_set: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in ``value_set`` (-1 if missing) and a mask of the values found."""
    indices = (
        pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()
    )
    return indices.astype(np.int64), indices >= 0


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct lowercase words, and each occurrence's hash and row index.

    Hashes are always negative to distinguish them from ids.
    """
    words = split_words(pc.utf8_lower(texts))
    return (
        hash_strings(words.distinct).view(np.int64) | _INT64.min,
        words.codes,
        words.rows,
    )


def _max_tail_count(count_histogram: list[tuple[int, int]], capacity: int) -> int:
    """Return the highest frequency whose words do not all fit in the head, or 0 if all fit."""
    for count, n_words in sorted(count_histogram, reverse=True):
        capacity -= n_words
        if capacity < 0:
            return count
    return 0


def _assign_ids(words: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Return ``words`` with a consecutive ``id`` starting at ``first_id``, and the next free id."""
    indexed = scratch_table(words.withColumn("id", monotonically_increasing_id()))
    partition = shiftright("id", _POSITION_BITS).cast("int")
    position = col("id") % (1 << _POSITION_BITS)
    sizes = dict(indexed.groupBy(partition).count().collect())
    offsets = first_id + lengths_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    )
    return indexed.withColumn("id", lit(offsets)[partition] + position), int(
        offsets[-1]
    )
