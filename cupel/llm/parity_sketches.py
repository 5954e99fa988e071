"""Shingle sets and parity sketches for the texts within a single task.

A sketch is a long, sparse bit vector in which each shingle flips the bit indexed by its hash.
Shingles that two sets share cancel out, so the Hamming distance between two sketches is a lower
bound on the size of the sets' symmetric difference. The bound still holds after XOR folding, which
is used in two ways: each block into a 64-bit join key, and the whole sketch into a short bit vector.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.batches import hash_strings, mix_hashes, lengths_to_offsets, split_words

# Use 25% more blocks than the pigeonhole principle needs, so the most frequent keys can be skipped.
_EXTRA_BLOCK_RATIO = Fraction(1, 4)


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return [
            self.hashes[start:end]
            for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]

    def only(self, mask: np.ndarray) -> "ShingleSets":
        """Return the sets selected by the boolean ``mask``."""
        return ShingleSets(self.hashes[np.repeat(mask, self.sizes)], self.sizes[mask])

    def xor_into(
        self, width: int, buckets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return a row of ``width`` buckets per set, XORing each shingle's value into its bucket."""
        table = np.zeros(len(self.sizes) * width, np.uint64)
        starts = np.repeat(np.arange(len(self.sizes)) * width, self.sizes)
        np.bitwise_xor.at(table, starts + buckets.astype(np.int64), values)
        return table.reshape(-1, width)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct word n-grams. A text shorter than ``shingle_words`` is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    n_words = np.bincount(words.rows, minlength=len(texts))
    remaining = np.cumsum(n_words)[words.rows] - np.arange(len(word_hashes))

    shingles = mix_hashes(word_hashes)
    for offset in range(1, shingle_words):
        shingles[:-offset] += word_hashes[offset:] * (remaining[:-offset] > offset)
        shingles = mix_hashes(shingles)
    is_complete = remaining >= np.minimum(n_words, shingle_words)[words.rows]
    shingles = shingles[is_complete]
    rows = words.rows[is_complete]

    for text_shingles in ShingleSets(shingles, np.bincount(rows)).each():
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return ShingleSets(
        shingles[is_first], np.bincount(rows[is_first], minlength=len(texts))
    )


def size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the smallest ``band`` such that ``size <= 2 ** band`` for each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1]


def max_symmetric_difference(
    size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the maximum symmetric difference between a set and a similar one at least as large."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def compute_block_keys(sets: ShingleSets, band: int, threshold: Fraction) -> np.ndarray:
    """Return a row of join keys per set, enough that any similar pair in the band shares a key."""
    n_blocks = (
        int(
            (max_symmetric_difference(1 << band, threshold) + 1)
            * (1 + _EXTRA_BLOCK_RATIO)
        )
        + 1
    )
    parities = sets.xor_into(
        n_blocks, _scale_to_range(sets.hashes, n_blocks), sets.hashes
    )
    return parities ^ mix_hashes(
        np.arange(n_blocks, dtype=np.uint64) + np.uint64(band << 40)
    )


def build_folded_sketches(sets: ShingleSets) -> np.ndarray:
    """Return a row of 64-bit words per set, sized at two bits per shingle of the largest set."""
    n_words = int(sets.sizes.max()) // 32 + 1
    bits = np.uint64(1) << (sets.hashes & np.uint64(63))
    return sets.xor_into(n_words, _scale_to_range(sets.hashes, n_words), bits)


def find_similar_sets(
    sets: ShingleSets, threshold: Fraction
) -> Iterator[tuple[int, int, Fraction]]:
    """Yield ``(i, j, similarity)`` for each pair ``j < i`` that meets the Jaccard ``threshold``."""
    shingles = sets.each()
    for i, candidates in _find_hamming_candidates(sets, threshold):
        scored_pairs = ((i, j, _jaccard(shingles[i], shingles[j])) for j in candidates)
        yield from (pair for pair in scored_pairs if pair[2] >= threshold)


def find_component_roots(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each set's connected component of the similarity graph.

    Sets that are already connected are not compared, so a group of near-duplicates takes about one
    intersection per member.
    """
    shingles = sets.each()
    roots = np.arange(len(sets.sizes))
    for i, candidates in _find_hamming_candidates(sets, threshold):
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if _jaccard(shingles[i], shingles[j]) >= threshold:
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
                candidates = candidates[roots[candidates] != low]
    return roots


def _find_hamming_candidates(
    sets: ShingleSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty set's index and earlier indices within the Hamming bound, nearest first."""
    sketches = build_folded_sketches(sets)
    sizes = sets.sizes
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    for i in np.flatnonzero(sizes):
        max_distance = (
            (sizes[:i] + sizes[i])
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
        )
        distance = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = np.flatnonzero(distance <= max_distance)
        yield i, candidates[np.argsort(distance[candidates])]


def _jaccard(left: np.ndarray, right: np.ndarray) -> Fraction:
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return Fraction(n_shared, len(left) + len(right) - n_shared)


def _scale_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(limit)) >> np.uint64(32)
