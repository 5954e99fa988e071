"""Test quality metrics against a pure-Python reference and each rule on a text that violates it."""

import random
from collections import Counter

import pytest

from cupel.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality
from tests.compare import to_multiset, get_physical_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    generate_words,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(1, 120)
LINES = [generate_text(seed, 12) for seed in range(10)]


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(frame):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "a b\na b\na b \n\n\n",
        generate_text(2, 60_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    result = evaluate_quality(frame(list(enumerate(texts)), DOCS_SCHEMA)).select(
        "doc_id", "quality.*"
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert to_multiset(result.select("doc_id", *count_columns)) == to_multiset(
        (i, *brute_force(text)) for i, text in enumerate(texts)
    )


def test_each_rule_rejects_violating_text(frame):
    violations = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": " ".join([generate_text(1, 30)] * 3),
        "word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in generate_words(1, 120)
        ),
        "symbols": CLEAN_TEXT.replace("a", "a#"),
        "capitals": CLEAN_TEXT.upper(),
        "stop_words": " ".join(
            word for word in generate_words(1, 120) if len(word) > 3
        ),
        "repeated_lines": "\n".join([CLEAN_TEXT, *["Home"] * 4]),
        "bullet_lines": "\n".join(f"- {line}" for line in LINES),
        "cut_off_lines": "\n".join(f"{line}..." for line in LINES),
    }
    rows = [
        *violations.items(),
        ("clean", CLEAN_TEXT),
        ("just_long_enough", generate_text(1, 50)),
    ]
    result = evaluate_quality(frame(rows, "name string, text string"))
    assert to_multiset(
        result.select("name", "quality.failed_rules", "quality.kept")
    ) == to_multiset(
        (name, [name] if name in violations else [], name not in violations)
        for name, _ in rows
    )


def test_stop_word_count_ignores_case_and_trailing_punctuation(frame):
    result = evaluate_quality(frame([(1, "The end of, IT. für theory")], DOCS_SCHEMA))
    assert result.first().quality.n_stop_words == 4


@pytest.mark.parametrize(("bound", "kept"), [(0.3, 1), (0.29, 0)])
def test_ratio_bound_is_inclusive(frame, bound, kept):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=bound)]
    assert (
        drop_low_quality(
            frame([(1, "# # # a b c d e f g")], DOCS_SCHEMA), rules
        ).count()
        == kept
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    valid_rows = [
        (1, CLEAN_TEXT, 7, "x"),
        (1, CLEAN_TEXT, 7, "x"),
        (None, CLEAN_TEXT, None, None),
    ]
    docs = frame(
        [*valid_rows, (2, None, 7, "x"), (3, "", 7, "x")],
        f"{DOCS_SCHEMA}, quality int, kept string",
    )
    assert to_multiset(drop_low_quality(docs)) == to_multiset(valid_rows)
    assert evaluate_quality(docs).filter("quality.kept").count() == 3
    assert drop_low_quality(frame([], DOCS_SCHEMA)).collect() == []


def test_rules_run_in_single_projection_without_shuffle(spark, small_dir):
    result = evaluate_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert_no_python_udfs(result)
    assert get_physical_plan(result).count(
        "Project"
    ) == 1 and "Exchange" not in get_physical_plan(result)
