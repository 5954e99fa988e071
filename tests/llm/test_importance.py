"""Test importance weights against unhashed counts and Gumbel top-k against expected sampling rates."""

import math
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from cupel.llm.corpus import semi_join_ids
from cupel.llm.importance import gumbel_top_k, importance_resample, importance_weights
from cupel.llm.queries import read_table
from tests.compare import assert_same_rows, to_multiset
from tests.llm.corpora import DOCS_SCHEMA, split_words

BUCKETS = 1 << 20
TARGET = [(1, "the cat sat"), (2, "The cat ran"), (3, None)]
RAW = [
    *TARGET,
    (4, "buy now " * 30_000),
    (5, ""),
    (None, "Été cat"),
    (6, "cat"),
    (6, "cat"),
]


def extract_features(text: str | None) -> list:
    words = split_words((text or "").lower())
    return [*words, *pairwise(words)]


def test_weights_match_unhashed_models(frame):
    raw_counts, target_counts = (
        Counter(f for _, text in rows for f in extract_features(text))
        for rows in (RAW, TARGET)
    )

    def log_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + BUCKETS)
        return math.log(
            (target_counts[feature] / target_counts.total() + raw_prob) / 2 / raw_prob
        )

    docs = frame(
        [(*row, "x") for row in RAW], f"{DOCS_SCHEMA}, log_weight string"
    ).repartition(2)
    assert_same_rows(
        importance_weights(docs, frame(TARGET, DOCS_SCHEMA), BUCKETS),
        [
            (
                i,
                len(extract_features(t)),
                sum(map(log_ratio, extract_features(t))) or None,
            )
            for i, t in RAW
        ],
    )


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    weighted = spark.range(20_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )

    def sample_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in gumbel_top_k(df, 800, seed).filter("selected").collect()
        }

    sample = sample_ids(weighted, 1)
    assert len(sample) == 800
    assert sum(doc_id % 2 for doc_id in sample) / 800 == pytest.approx(0.75, abs=0.05)
    assert sample_ids(weighted.repartition(3), 1) == sample != sample_ids(weighted, 2)


def test_duplicates_get_distinct_ranks_and_empty_texts_are_not_selected(frame):
    rows = importance_resample(
        frame(RAW, DOCS_SCHEMA), frame([], DOCS_SCHEMA), k=100
    ).collect()
    assert sorted(row.rank for row in rows) == list(range(1, len(RAW) + 1))
    assert to_multiset(
        (r.doc_id, r.log_weight, r.selected) for r in rows
    ) == to_multiset((i, 0.0 if text else None, bool(text)) for i, text in RAW)


def test_empty_corpus_returns_no_rows(frame):
    assert (
        importance_resample(
            frame([], DOCS_SCHEMA), frame(TARGET, DOCS_SCHEMA), k=1
        ).collect()
        == []
    )


def test_selection_agrees_with_held_out_labels(spark, medium_dir):
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    target = semi_join_ids(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"))
    resampled = importance_resample(docs, target, k=8500)
    held_out = resampled.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    assert held_out.agg(expr("avg(int(int(selected) = quality))")).first()[0] > 0.95
