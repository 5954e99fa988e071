"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import jaccard_join
from cupel.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from cupel.llm.parity_sketches import (
    compute_block_keys,
    build_folded_sketches,
    build_shingle_sets,
)
from tests.compare import to_multiset
from tests.llm.corpora import (
    DOCS_SCHEMA,
    ascii_lower,
    apply_random_edits,
    generate_words,
    generate_text,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (i, a), (j, b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(a & b)
        if component_ids[i] != component_ids[j] and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in component_ids.items()
            }
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def build_corpus() -> list[tuple]:
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one ",
        "ÉTÉ",
        "été",
        "a b",
        "b a",
        "a " * 4,
        "a " * 6,
    ]
    for seed, size in enumerate([11, 12, 19, 33, 35, 66, 70, 130, 260, 30_000]):
        words = generate_words(seed, size)
        variants = range(7 if size < 999 else 2)
        texts += [
            " ".join(apply_random_edits(words, k, k * size // 150)) for k in variants
        ]
    # Prefixes of one text form a chain of matches across size bands, with pairs exactly at the threshold.
    texts += [
        generate_text(50, size)
        for size in (20, 22, 24, 29, 32, 34, 36, 40, 44, 56, 62, 69, 84)
    ]
    texts += [
        " ".join(apply_random_edits(generate_words(60, 80), seed, seed % 4))
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(70, 60)} {generate_text(100 + seed, seed % 30)}"
        for seed in range(60)
    ]
    rows = [((i * 7919) % 1009 - 100, text) for i, text in enumerate(texts)]
    return rows + [
        *rows[20:25],
        (None, generate_text(50, 40)),
        (rows[40][0], generate_text(50, 84)),
    ]


@pytest.mark.parametrize(
    ("session", "width", "percent", "slice_shingles"),
    [("spark", 3, 90, 500_000), ("unassisted", 5, 80, 4000)],
)
def test_groups_match_brute_force(
    request, frame, session, width, percent, slice_shingles
):
    docs = frame(
        build_corpus(), DOCS_SCHEMA, request.getfixturevalue(session)
    ).repartition(3)
    groups = find_similar_groups(docs, width, percent / 100, slice_shingles)
    assert to_multiset(groups) == to_multiset(
        brute_force(build_corpus(), width, percent)
    )


def test_pairs_match_brute_force(frame):
    rows = list(enumerate(text for _, text in build_corpus()))
    canonical_ids, expected = {}, []
    for doc_id, shingle_set in ((i, frozenset(shingles(text, 5))) for i, text in rows):
        if shingle_set and canonical_ids.setdefault(shingle_set, doc_id) != doc_id:
            expected.append((doc_id, canonical_ids[shingle_set], 1.0))
    for a, b in combinations(canonical_ids, 2):
        if 5 * len(a & b) >= 4 * (union_size := len(a) + len(b) - len(a & b)):
            expected.append(
                (canonical_ids[b], canonical_ids[a], len(a & b) / union_size)
            )
    docs = frame([*rows, rows[20], (None, rows[20][1])], DOCS_SCHEMA)
    assert to_multiset(find_similar_pairs(docs, slice_shingles=10_000)) == to_multiset(
        expected
    )


def test_large_near_duplicate_cluster_scales_linearly(frame, monkeypatch):
    original_tiles = jaccard_join._tiles
    tile_sizes = []

    def record_tile_sizes(slices):
        tile_sizes.extend(original_tiles(slices).groupBy("tile").count().collect())
        return original_tiles(slices)

    monkeypatch.setattr(jaccard_join, "_tiles", record_tile_sizes)
    docs = frame(
        [(n, f"{generate_text(1, 100)} page {n}") for n in range(3000)], DOCS_SCHEMA
    )
    groups = find_similar_groups(docs, slice_shingles=30_000)
    assert to_multiset(groups.select("component_id")) == {(0,): 3000}
    assert (
        sum(size for _, size in tile_sizes) < 3 * 3000
        and max(size for _, size in tile_sizes) < 300
    )


def test_sketch_distance_is_bounded_by_symmetric_difference():
    for seed in range(40):
        texts = [
            generate_text(seed, 200),
            " ".join(apply_random_edits(generate_words(seed, 200), seed, seed)),
        ]
        difference = len(shingles(texts[0], 3) ^ shingles(texts[1], 3))
        shingle_sets = build_shingle_sets(pa.array(texts), 3)
        sketches = build_folded_sketches(shingle_sets)
        block_keys = compute_block_keys(shingle_sets, 8, Fraction(9, 10))
        assert (
            difference / 3
            <= np.bitwise_count(sketches[0] ^ sketches[1]).sum()
            <= difference
        )
        assert (block_keys[0] != block_keys[1]).sum() <= difference


def test_keeps_one_document_per_group_and_preserves_columns(frame):
    text = generate_text(1, 100)
    expected = [
        (1, text, 1, "a"),
        (4, None, 4, None),
        (5, None, 5, "e"),
        (None, text, 6, "f"),
    ]
    rows = [*expected, (2, text.upper(), 2, "b"), (3, f"{text} more", 3, "c")]
    docs = frame(rows, f"{DOCS_SCHEMA}, row int, component_id string")
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected)


def test_empty_input_returns_no_groups(frame):
    assert find_similar_groups(frame([], DOCS_SCHEMA)).collect() == []


def test_rejects_zero_similarity_threshold(frame):
    with pytest.raises(ValueError):
        find_similar_groups(frame([], DOCS_SCHEMA), similarity=0)
