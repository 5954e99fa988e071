"""Detect potentially duplicated hashes with a pair of Bloom filters."""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.batches import Batches, to_list_array, map_chunks, mix_hashes

_BITS_PER_HASH = 4
_SHARD_WORDS = 1 << 13


class DuplicateBloomFilter:
    """Two blocked Bloom filters, ``once`` and ``twice``. Each hash maps to a single 64-bit word."""

    def __init__(self, n_words: int) -> None:
        self.once = np.zeros(n_words, np.uint64)
        self.twice = np.zeros(n_words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        """Add all hashes to ``once``, and repeated or previously seen hashes to ``twice``."""
        distinct, counts = np.unique(hashes, return_counts=True)
        is_duplicate = (counts > 1) | might_contain(self.once, distinct)
        word_indices, masks = _word_indices_and_masks(distinct, len(self.once))
        np.bitwise_or.at(self.twice, word_indices[is_duplicate], masks[is_duplicate])
        np.bitwise_or.at(self.once, word_indices, masks)

    def merge(
        self, word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
    ) -> None:
        """Merge another filter pair at distinct ``word_indices``. Bits seen by both go to ``twice``."""
        self.twice[word_indices] |= twice | (self.once[word_indices] & once)
        self.once[word_indices] |= once


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    word_indices, masks = _word_indices_and_masks(hashes, len(bloom))
    return bloom[word_indices] & masks == masks


def build_duplicate_filter(
    texts: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], n_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of ``n_bytes`` containing every hash that repeats in ``texts``.

    Each task builds a local filter pair and emits only the words it modified. These are merged
    by shard on the executors, and only the final ``twice`` filter is collected to the driver.
    """
    n_words = max(1, n_bytes // 8)

    def build_partial_filters(chunks: Batches) -> Batches:
        local_filter = DuplicateBloomFilter(n_words)
        for chunk in chunks:
            local_filter.add(hash_fn(chunk["text"]))
        nonzero_indices = np.flatnonzero(local_filter.once)
        shards, lengths = np.unique(nonzero_indices // _SHARD_WORDS, return_counts=True)
        yield pa.record_batch(
            {
                "shard": shards,
                "words": to_list_array(
                    (nonzero_indices % _SHARD_WORDS).astype(np.int16), lengths
                ),
                "once": to_list_array(
                    local_filter.once[nonzero_indices].view(np.int64), lengths
                ),
                "twice": to_list_array(
                    local_filter.twice[nonzero_indices].view(np.int64), lengths
                ),
            }
        )

    def merge_shards(batches: Batches) -> Batches:
        shard_filters = defaultdict(lambda: DuplicateBloomFilter(_SHARD_WORDS))
        for batch in batches:
            for shard, word_indices, *filters in zip(*batch.columns, strict=True):
                once, twice = (
                    bits.values.to_numpy().view(np.uint64) for bits in filters
                )
                shard_filters[shard.as_py()].merge(
                    word_indices.values.to_numpy(), once, twice
                )
        for shard, shard_filter in shard_filters.items():
            yield pa.record_batch(
                {"shard": [shard], "twice": [shard_filter.twice.tobytes()]}
            )

    schema = "shard long, words array<short>, once array<long>, twice array<long>"
    partial_df = map_chunks(texts.select("text"), build_partial_filters, schema)
    merged_df = partial_df.repartition("shard").mapInArrow(
        merge_shards, "shard long, twice binary"
    )
    bloom = np.zeros((n_words // _SHARD_WORDS + 1, _SHARD_WORDS), np.uint64)
    for shard, twice in merged_df.collect():
        bloom[shard] = np.frombuffer(twice, np.uint64)
    return bloom.ravel()[:n_words]


def _word_indices_and_masks(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed_hashes = mix_hashes(hashes)
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << ((mixed_hashes >> np.uint64(6 * i)) & np.uint64(63))
    return (hashes % np.uint64(n_words)).astype(np.int64), masks
