"""Test decontamination against a brute-force sliding-window search and injected benchmark leaks."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cupel.llm.decontamination import (
    MatchConfig,
    _compute_window_fingerprints,
    drop_contaminated,
    find_leaks,
)
from tests.compare import assert_same_rows, to_multiset, get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    apply_random_edits,
    generate_words,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"
PREAMBLE = "Which of the following is true of"
ITEMS = [
    (1, f"{PREAMBLE} {generate_text(1, 12)}?"),
    (2, f"{PREAMBLE} {generate_text(2, 12)}?"),
    (3, generate_text(3, 45)),
    (4, "Été à Köln, 1999 again"),
    (5, "too short"),
    (6, None),
    (None, generate_text(7, 20)),
]

SPARK_HASH_SEED = 42


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words: list[str], width: int = 5) -> set:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def fingerprint(words: list[str]) -> np.ndarray:
    hashes = np.array(
        [xxhash.xxh64_intdigest(w.encode(), SPARK_HASH_SEED) for w in words], "u8"
    )
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    return np.array([len(word) for word in words]) @ signs > 0


def brute_force(rows: list[tuple], config: MatchConfig) -> list[tuple]:
    items = [(i, tokenize(text)) for i, text in ITEMS if i and len(tokenize(text)) >= 5]
    item_freq = Counter(shingle for _, words in items for shingle in shingles(words))

    def sum_idf(shingle_set: set) -> int:
        return sum(
            round(1000 * math.log1p(len(items) / max(item_freq[s], 1)))
            for s in shingle_set
        )

    def get_radius(item: list[str]) -> int:
        return config.radius + (config.blocks if len(item) <= config.short_words else 0)

    targets = [(item_id, item, False, get_radius(item)) for item_id, item in items]
    size = config.excerpt_words
    for item_id, item in (entry for entry in items if size and len(entry[1]) > size):
        for excerpt in (
            item[offset : offset + size] for offset in range(len(item) - size + 1)
        ):
            if sum(tuple(excerpt) in shingles(words, size) for _, words in items) == 1:
                targets.append((item_id, excerpt, True, config.blocks - 1))

    best_matches = {}
    for doc_id, words in ((i, tokenize(text)) for i, text in rows if i is not None):
        for item_id, item, is_excerpt, radius in targets:
            item_shingles, threshold = shingles(item), config.min_similarity
            if (
                is_excerpt
                and sum(item_freq[s] > 1 for s in item_shingles) / len(item_shingles)
                >= threshold
            ):
                threshold = 1
            for window_end in range(1, len(words) + len(item)):
                start, end = max(window_end - len(item), 0), min(window_end, len(words))
                window_shingles = shingles(words[start:end])
                overlap_weight = sum_idf(window_shingles & item_shingles)
                similarity = overlap_weight and overlap_weight / sum_idf(
                    window_shingles | item_shingles
                )
                if similarity >= threshold:
                    distance = int(
                        (fingerprint(words[start:end]) != fingerprint(item)).sum()
                    )
                    if distance <= radius:
                        match = is_excerpt, -similarity, start, end, distance
                        best_matches[doc_id, item_id] = min(
                            best_matches.get((doc_id, item_id), match), match
                        )
    return [
        (*ids, -neg_sim, dist, start, end, is_excerpt)
        for ids, (is_excerpt, neg_sim, start, end, dist) in best_matches.items()
    ]


def build_corpus() -> list[tuple]:
    def pad_passage(seed: int, passage: str) -> str:
        return f"{generate_text(seed, seed % 50)} {passage} {generate_text(seed + 1, seed % 7)}"

    passages = [text for _, text in ITEMS if text]
    passages += [
        " ".join(apply_random_edits(generate_words(3, 45), seed, seed % 5))
        for seed in range(20)
    ]
    passages += [generate_text(3, size) for size in (9, 12, 13, 20, 33, 40)]
    texts = [
        None,
        "",
        "?",
        *passages,
        *(pad_passage(100 + i, p) for i, p in enumerate(passages)),
    ]
    texts += [f"{ITEMS[0][1]} {generate_text(9, 3000)} {ITEMS[1][1]} {ITEMS[0][1]}"]
    rows = list(enumerate(texts))
    return rows + [rows[3], (3, ITEMS[2][1]), (None, ITEMS[2][1])]


@pytest.mark.parametrize(
    ("session", "matching"),
    [
        ("spark", MatchConfig()),
        ("spark", MatchConfig(excerpt_words=None)),
        ("unassisted", MatchConfig(radius=5, blocks=4)),
    ],
)
def test_leaks_match_brute_force(request, frame, session, matching):
    spark = request.getfixturevalue(session)
    benchmark = frame([*ITEMS, ITEMS[0]], BENCHMARK_SCHEMA, spark)
    leaks = find_leaks(frame(build_corpus(), DOCS_SCHEMA, spark), benchmark, matching)
    assert_no_python_udfs(leaks)
    assert_same_rows(leaks, brute_force(build_corpus(), matching))


def test_drops_only_contaminated_documents(frame):
    reworded = generate_words(3, 45)
    reworded[20] = "other"
    contaminated = [
        ITEMS[0][1].upper().replace(" ", ",\n"),
        f"{generate_text(10, 40_000)} {' '.join(reworded)}",
        "ÉTÉ À KÖLN (1999) again!",
    ]
    clean = [
        None,
        "",
        "too short",
        f"{PREAMBLE} {generate_text(11, 12)}",
        " ".join(sorted(generate_words(3, 45))),
    ]
    rows = [(i, text, 1, 2) for i, text in enumerate(clean + contaminated)]
    docs = frame(rows, f"{DOCS_SCHEMA}, item_id int, words int")
    benchmark = frame(
        [(*item, 1, 2) for item in ITEMS], f"{BENCHMARK_SCHEMA}, doc_id int, size int"
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        rows[: len(clean)]
    )


def test_detects_partial_quotes_and_ignores_shared_instructions(frame):
    instructions = generate_text(20, 16)
    question = generate_words(21, 70)
    item = f"{instructions} {' '.join(question)}"
    benchmark = [(1, item), (2, f"{instructions} {generate_text(22, 70)}"), (3, item)]
    quotes = [
        question[30:43],
        question[:6] + question[-15:],
        [item],
        question[:9],
        [instructions],
    ]
    docs = [
        (i, " ".join(generate_words(30, 40) + quote + generate_words(31, 40)))
        for i, quote in enumerate(quotes)
    ]
    leaks = find_leaks(frame(docs, DOCS_SCHEMA), frame(benchmark, BENCHMARK_SCHEMA))
    assert to_multiset(leaks.select("doc_id", "item_id", "is_excerpt")) == to_multiset(
        (doc_id, item_id, doc_id < 2) for doc_id in range(3) for item_id in (1, 3)
    )


def test_detects_unique_excerpt_that_overlaps_other_items(frame):
    first = generate_words(40, 50)
    second = generate_words(41, 50)
    items = [
        first,
        second,
        first[14:19] + generate_words(42, 30),
        [*second[10:22], "x", *generate_words(43, 30)],
    ]
    quotes = [first[10:23], second[10:23], second[10:22], [*second[10:22], "y"]]
    docs, benchmark = (
        list(enumerate(map(" ".join, texts))) for texts in (quotes, items)
    )
    leaks = find_leaks(frame(docs, DOCS_SCHEMA), frame(benchmark, BENCHMARK_SCHEMA))
    assert to_multiset(leaks.select("doc_id", "item_id", "is_excerpt")) == to_multiset(
        [(0, 0, True), (1, 1, True)]
    )


def test_detects_short_items_with_middle_word_replaced(frame):
    items = [generate_words(seed, 19 + seed % 7) for seed in range(100, 200)]
    edited_items = [[*item[:9], "replacement", *item[10:]] for item in items]
    distances = [
        (fingerprint(a) != fingerprint(b)).sum() for a, b in zip(items, edited_items)
    ]
    assert max(distances) > MatchConfig().radius
    docs, benchmark = (
        list(enumerate(map(" ".join, texts))) for texts in (edited_items, items)
    )
    leaks = find_leaks(frame(docs, DOCS_SCHEMA), frame(benchmark, BENCHMARK_SCHEMA))
    assert to_multiset(leaks.select("doc_id", "item_id")) == to_multiset(
        (i, i) for i in range(len(items))
    )


def test_simhash_bit_votes_are_not_shuffled_or_sorted(frame):
    segments = frame(
        [(1, 5, generate_words(1, 9))], "stretch long, size int, words array<string>"
    )
    downstream_plan, _, upstream_plan = get_physical_plan(
        _compute_window_fingerprints(segments)
    ).rpartition("getbit")
    assert "Window" in downstream_plan and not re.search(
        "Exchange|Sort", downstream_plan
    )
    assert upstream_plan.count("Exchange") == 1


def test_rejects_excerpt_shorter_than_shingle():
    with pytest.raises(ValueError, match="excerpt"):
        MatchConfig(excerpt_words=4)


@pytest.mark.parametrize(("docs", "items"), [([], ITEMS), (ITEMS, [])])
def test_empty_input_returns_no_leaks(frame, docs, items):
    assert (
        find_leaks(frame(docs, DOCS_SCHEMA), frame(items, BENCHMARK_SCHEMA)).collect()
        == []
    )
