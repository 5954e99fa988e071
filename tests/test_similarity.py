"""Tests for the edit-distance join against a brute-force pairwise comparison. Names are synthetic."""

import random
from itertools import combinations

import pytest

from cupel.operators.similarity import find_similar_pairs
from tests.compare import to_multiset


def _edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
        previous_row = row
    return previous_row[-1]


def _generate_misspelled_names(count: int) -> list[str]:
    """Generate misspellings of a few base names, including very short ones and shared first names."""
    rng = random.Random(5)
    names = []
    for _ in range(count):
        base_name = rng.choice(
            ["", "ab", "abab", "marianne li", "marianne lindqvist", "é🌲" * 6]
        )
        chars = list(base_name)
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "a", "b", "è", "🌳"]
            )
        names.append("".join(chars))
    return names


@pytest.mark.parametrize(
    ("max_edits", "crowded_bucket"), [(2, 1000), (2, 3), (1, 3), (3, 1000)]
)
def test_returns_each_pair_within_edit_distance_once(frame, max_edits, crowded_bucket):
    people = [
        (n, n % 2, name) for n, name in enumerate(_generate_misspelled_names(240))
    ]
    candidate_pairs = ((a, b) for a, b in combinations(people, 2) if a[1] == b[1])
    pair_distances = [
        (a[0], b[0], _edit_distance(a[2], b[2])) for a, b in candidate_pairs
    ]
    rows_with_nulls = [(900, None, "ab"), (901, None, "ab"), (902, 0, None)]
    df = frame([*people, *rows_with_nulls], "id int, town int, name string")
    result_df = find_similar_pairs(
        df, "id", "name", ["town"], max_edits, crowded_bucket
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in pair_distances if pair[2] <= max_edits
    )


def test_long_strings_are_compared_without_truncation(frame):
    text = "".join(random.Random(6).choices("abcdef", k=5000))
    df = frame(
        [(1, text), (2, f"x{text[:-1]}"), (3, f"{text}xyz")], "id int, name string"
    )
    assert to_multiset(find_similar_pairs(df, "id", "name", [], 2)) == to_multiset(
        [(1, 2, 2)]
    )
