"""Test pattern spans against a pure-Python reference and the Markov models on held-out strings.

All keys and passwords here are synthetic.
"""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col, exp

from cupel.llm.randomness import RandomnessModel, generate_labelled_samples
from cupel.llm.secret_scan import RANDOM_KIND, scan_secrets
from tests.compare import to_multiset
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    generate_words,
    generate_text,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def model(frame) -> RandomnessModel:
    docs = frame(
        [
            *((i, generate_text(i, 80)) for i in range(300)),
            (300, None),
            (None, "a b c"),
        ],
        DOCS_SCHEMA,
    )
    return RandomnessModel.train(generate_labelled_samples(docs))


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, regex, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_pattern_spans_match_brute_force(frame, model):
    rng = random.Random(0)
    fragments = ["token", "API_Key", "ſecret", "=", ": ", '"', "😀", "\n"]
    fragments += ["AKIA", "AB12CD34", "0123abcd"]
    texts = [
        None,
        "",
        "token:token:abcdefg",
        "a" * 23,
        "a" * 24,
        "😀 passwd = 'x1y2z3' " * 5000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    scanned = scan_secrets(frame(list(enumerate(texts)), DOCS_SCHEMA), model)
    assert_no_python_udfs(scanned)
    spans_by_doc = {
        r.doc_id: [tuple(s) for s in r.secrets if s.kind != RANDOM_KIND]
        for r in scanned.collect()
    }
    assert spans_by_doc == {i: brute_force(text) for i, text in enumerate(texts)}
    assert {span[0] for spans in spans_by_doc.values() for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_keys_and_ignores_unseen_identifiers(frame, model):
    rng = random.Random(1)
    alphabets = [
        ascii_letters + digits,
        ascii_uppercase + digits,
        ascii_letters + digits + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabets[i % 3], k=rng.randint(24, 44)))
        for i in range(200)
    ]
    styles = ["_".join, "".join, lambda words: "".join(map(str.title, words)) + "2"]
    identifiers = [styles[i % 3](generate_words(1000 + i, 5)) for i in range(200)] + [
        "4092584840198885"
    ]
    docs = frame(
        [(i, f"é {value}.") for i, value in enumerate(keys + identifiers)], DOCS_SCHEMA
    )
    spans_by_doc = {
        row.doc_id: row.secrets for row in scan_secrets(docs, model).collect()
    }
    assert (
        sum(
            spans_by_doc[i] == [(RANDOM_KIND, 2, 2 + len(key))]
            for i, key in enumerate(keys)
        )
        >= 196
    )
    assert not any(spans_by_doc[len(keys) + i] for i in range(len(identifiers)))


def test_likelihood_ratio_matches_transition_counts(frame):
    samples = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    trained_model = RandomnessModel.train(
        frame(samples, "sample string, is_random boolean")
    )
    ratio = frame([("ab",)], "s string").select(
        exp(trained_model.log_likelihood_ratio(col("s")))
    )
    assert ratio.first()[0] == pytest.approx(
        (3 / 69 * 3 / 69) / (2 / 68 * 1 / 68), rel=0.01
    )


def test_training_sample_size_is_bounded(frame):
    docs = frame([(i, generate_text(i, 100)) for i in range(20)], DOCS_SCHEMA)
    assert generate_labelled_samples(docs, max_docs=5, per_doc=3).count() == 5 * 3 * 2


def test_handles_edge_case_rows_and_empty_input(frame):
    empty_df = frame([], DOCS_SCHEMA)
    untrained_model = RandomnessModel.train(generate_labelled_samples(empty_df))
    assert scan_secrets(empty_df, untrained_model).collect() == []
    rows = [(None, "token=abcdef", 1), (None, "token=abcdef", 1)]
    scanned = scan_secrets(frame(rows, f"{DOCS_SCHEMA}, secrets int"), untrained_model)
    assert to_multiset(scanned) == to_multiset(
        [(None, "token=abcdef", [("assign", 0, 12)])] * 2
    )
