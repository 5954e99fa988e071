"""Test line deduplication against a pure-Python reference, with well-sized and saturated Bloom filters."""

import random

import numpy as np
import pytest

from cupel.llm.line_dedup import drop_duplicate_lines
from cupel.llm.repeat_filter import DuplicateBloomFilter, might_contain
from tests.compare import to_multiset
from tests.llm.corpora import DOCS_SCHEMA, ascii_lower, generate_text

FOOTER = "All rights reserved."


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids = {}
    for doc_id, text in sorted((i, text or "") for i, text in rows if i is not None):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None
            or len(normalize(x)) < 10
            or first_doc_ids[normalize(x)] == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    shared_lines = [
        FOOTER,
        f" {FOOTER.upper()}\r",
        "123456789",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
        " ",
    ]
    shared_lines += [generate_text(seed, 4) for seed in range(30)]
    rows = [
        (
            i,
            "\n".join(
                rng.choices(
                    [*shared_lines, generate_text(100 + i, 6)], k=rng.randrange(8)
                )
            ),
        )
        for i in range(-5, 200)
    ]
    long_text = "\n".join(generate_text(seed, 4) for seed in range(20_000))
    return rows + [
        *rows[:9],
        (7, f"another text under a used id\n{FOOTER}"),
        (None, f"{FOOTER}\nonly here and in one more"),
        (300, "only here and in one more"),
        (301, None),
        (302, long_text),
        (303, long_text),
    ]


def test_keeps_duplicate_line_in_document_with_lowest_id(frame):
    rows = [
        (2, f"b\n {FOOTER.upper()}\nshort"),
        (1, f"{FOOTER}\nshort\n{FOOTER}"),
        (3, FOOTER),
    ]
    assert to_multiset(drop_duplicate_lines(frame(rows, DOCS_SCHEMA))) == to_multiset(
        [(1, rows[1][1], 3, 0), (2, "b\nshort", 3, 1), (3, "", 1, 1)]
    )


@pytest.mark.parametrize(
    ("session", "filter_bytes"), [("spark", 1 << 20), ("unassisted", 8)]
)
def test_result_matches_brute_force(request, frame, session, filter_bytes):
    docs = frame(
        build_corpus(), DOCS_SCHEMA, request.getfixturevalue(session)
    ).repartition(3)
    result = drop_duplicate_lines(docs, max_filter_bytes=filter_bytes)
    assert to_multiset(result) == to_multiset(brute_force(build_corpus()))


def test_preserves_extra_columns_with_conflicting_or_dotted_names(frame):
    schema = (
        f"{DOCS_SCHEMA}, row int, lost int, text_hash int, `a.b` int, n_lines string"
    )
    docs = frame(
        [(1, FOOTER, 1, 2, 3, 4, "x"), (2, FOOTER, 5, 6, 7, None, "y")], schema
    )
    assert to_multiset(drop_duplicate_lines(docs)) == to_multiset(
        [(1, FOOTER, 1, 2, 3, 4, 1, 0), (2, "", 5, 6, 7, None, 1, 1)]
    )


def test_empty_input_returns_no_rows(frame):
    assert drop_duplicate_lines(frame([], DOCS_SCHEMA)).collect() == []


def test_merged_filters_detect_all_duplicates_with_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 20_000, np.uint64)
    left = DuplicateBloomFilter(20_000 * 12 // 64)
    right = DuplicateBloomFilter(20_000 * 12 // 64)
    left.add(np.concatenate([hashes[:10_000], hashes[:100]]))
    left.add(hashes[100:200])
    right.add(np.concatenate([hashes[10_000:], hashes[200:300]]))
    left.merge(np.arange(len(right.once)), right.once, right.twice)
    assert might_contain(left.twice, hashes[:300]).all()
    assert might_contain(left.twice, hashes[300:]).mean() < 0.02
