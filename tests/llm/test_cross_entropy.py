"""Test distributed bigram cross-entropy against a pure-Python reference implementation."""

import math
import random
from collections import Counter
from collections.abc import Callable
from itertools import pairwise

import pytest

from cupel.llm.corpus import semi_join_ids
from cupel.llm.cross_entropy import cross_entropy_difference
from cupel.llm.queries import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import DOCS_SCHEMA, split_words
from tests.plan_metrics import count_shuffled_rows


def generate_sentences(seed: int, count: int, words: str) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(words.split(), k=rng.randrange(1, 20)))
        for _ in range(count)
    ]


TARGET = list(
    enumerate([*generate_sentences(1, 20, "the The cat sat on été ÉTÉ"), "once", None])
)
CORPUS = list(
    enumerate([*generate_sentences(2, 60, "the cat cat buy now on"), "", None])
)
CORPUS += [
    CORPUS[0],
    (99, "cat on " * 30_000),
    (1, "same id, other text"),
    (None, "the cat sat"),
]


def brute_force(rows: list[tuple], target: list[tuple]) -> list[tuple]:
    word_counts = Counter(
        word for _, text in rows + target for word in split_words((text or "").lower())
    )
    vocab = {word for word, count in word_counts.items() if count > 1} | {
        "<edge>",
        "<unknown>",
    }

    def extract_bigrams(text: str | None) -> list[tuple]:
        words = [
            w if w in vocab else "<unknown>" for w in split_words((text or "").lower())
        ]
        return list(pairwise(["<edge>", *words, "<edge>"])) if words else []

    bigram_counts = [
        Counter(b for _, text in corpus for b in extract_bigrams(text))
        for corpus in (target, rows)
    ]
    sizes = [max(counts.total(), 1) for counts in bigram_counts]

    def fit_model(counts: Counter, rate: float) -> Callable:
        unigrams = {w: rate * sum(counts[v, w] for v in vocab) + 1 for w in vocab}
        discounted = Counter(
            {pair: n * rate - 1 + (1 - rate) ** n for pair, n in counts.items()}
        )
        backoff_mass = {
            v: unigrams[v] - sum(discounted[v, w] for w in vocab) for v in vocab
        }
        probs = {
            (v, w): (
                discounted[v, w]
                + backoff_mass[v] * unigrams[w] / sum(unigrams.values())
            )
            / unigrams[v]
            for v in vocab
            for w in vocab
        }
        assert all(math.isclose(sum(probs[v, w] for w in vocab), 1) for v in vocab)
        return lambda pairs: -sum(math.log2(probs[pair]) for pair in pairs) / len(pairs)

    target_loss, background_loss = (
        fit_model(c, min(sizes) / size)
        for c, size in zip(bigram_counts, sizes, strict=True)
    )
    return [
        (
            (
                i,
                len(b),
                target_loss(b),
                background_loss(b),
                target_loss(b) - background_loss(b),
            )
            if b
            else (i, 0, None, None, None)
        )
        for i, b in ((i, extract_bigrams(text)) for i, text in rows)
    ]


@pytest.mark.parametrize(
    ("session", "target", "common_share"),
    [("spark", TARGET, 1e-6), ("unassisted", TARGET, 0.01), ("spark", [], 1e-6)],
)
def test_losses_match_brute_force(request, frame, session, target, common_share):
    spark = request.getfixturevalue(session)
    docs = frame(
        [(*row, 1, 2) for row in CORPUS], f"{DOCS_SCHEMA}, row int, score int", spark
    )
    scores = cross_entropy_difference(
        docs.repartition(2),
        frame(target, DOCS_SCHEMA, spark),
        common_share=common_share,
    )
    assert_same_rows(scores, brute_force(CORPUS, target))


@pytest.mark.parametrize(("head_words", "common_share"), [(0, 1e-6), (3, 0.01)])
def test_scores_match_for_joined_and_broadcast_words(
    frame, unassisted, head_words, common_share
):
    docs, target = (frame(rows, DOCS_SCHEMA, unassisted) for rows in (CORPUS, TARGET))
    scores = cross_entropy_difference(
        docs.repartition(2), target, common_share=common_share, head_words=head_words
    )
    assert_same_rows(scores, brute_force(CORPUS, TARGET))


def test_vocabulary_includes_words_seen_twice_in_large_corpus(frame):
    rows = [(i, "cat on " * 60_000) for i in range(10)]
    rows += [(10, "okapi quagga"), (11, "okapi quagga"), (12, "tapir dugong")]
    scores = cross_entropy_difference(
        frame(rows, DOCS_SCHEMA), frame(TARGET, DOCS_SCHEMA)
    )
    assert_same_rows(scores, brute_force(rows, TARGET))


def test_rare_bigrams_are_not_shuffled_as_individual_rows(frame):
    scores = cross_entropy_difference(
        frame(CORPUS, DOCS_SCHEMA), frame(TARGET, DOCS_SCHEMA), common_share=1
    )
    assert_same_rows(scores, brute_force(CORPUS, TARGET))
    assert count_shuffled_rows(scores) < 1000


def test_scores_are_independent_of_bucket_count(frame, monkeypatch):
    monkeypatch.setattr("cupel.llm.cross_entropy._TOKENS_PER_BUCKET", 1000)
    docs = frame(CORPUS, DOCS_SCHEMA).repartition(3)
    scores = cross_entropy_difference(
        docs, frame(TARGET, DOCS_SCHEMA), common_share=0.01, head_words=3
    )
    assert_same_rows(scores, brute_force(CORPUS, TARGET))


def test_blank_documents_have_null_losses(frame):
    rows = [(1, ""), (2, None), (None, " ")]
    scores = cross_entropy_difference(
        frame(rows, DOCS_SCHEMA), frame(TARGET, DOCS_SCHEMA)
    )
    assert_same_rows(scores, [(doc_id, 0, None, None, None) for doc_id, _ in rows])


def test_empty_corpus_returns_no_rows(frame):
    assert (
        cross_entropy_difference(
            frame([], DOCS_SCHEMA), frame(TARGET, DOCS_SCHEMA)
        ).collect()
        == []
    )


def test_held_out_high_quality_documents_score_lower(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    target = semi_join_ids(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    held_out = cross_entropy_difference(docs, target).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = held_out.collect()
    good_scores, bad_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert (
        sum(g < b for g in good_scores for b in bad_scores)
        / (len(good_scores) * len(bad_scores))
        > 0.8
    )
