"""Tests for stratified sampling: sample size, unbiased selection of duplicates and reproducibility."""

from collections import Counter

import pytest

from cupel import crosscheck
from cupel.operators.sampling import stratified_sample
from cupel.quality.queries import sales_review_sample
from tests.compare import to_multiset, connect

SCHEMA = "stratum string, a int, b int"
SMALL_STRATUM_ROWS = [
    ("small", None, 1),
    ("small", 1, None),
    ("small", 1, None),
    ("small", None, None),
]
LARGE_STRATUM_ROWS = [("large", n, 0) for n in range(4000)] + [("large", -1, 1)] * 2000


@pytest.fixture(scope="module")
def sample(frame):
    return to_multiset(
        stratified_sample(
            frame(SMALL_STRATUM_ROWS + LARGE_STRATUM_ROWS, SCHEMA), "stratum", 600
        )
    )


def test_keeps_small_stratum_and_downsamples_large_stratum(sample):
    population = to_multiset(
        [(*row, 4) for row in SMALL_STRATUM_ROWS]
        + [(*row, 6000) for row in LARGE_STRATUM_ROWS]
    )
    assert sample <= population
    assert Counter(row[0] for row in sample.elements()) == {"small": 4, "large": 600}


def test_duplicate_rows_are_sampled_proportionally(sample):
    assert sample["large", -1, 1, 6000] == pytest.approx(200, abs=40)


def test_sample_depends_on_seed_but_not_row_order(frame, sample):
    shuffled_df = frame(
        (SMALL_STRATUM_ROWS + LARGE_STRATUM_ROWS)[::-1], SCHEMA
    ).repartition(5)
    assert to_multiset(stratified_sample(shuffled_df, "stratum", 600)) == sample
    assert to_multiset(stratified_sample(shuffled_df, "stratum", 600, seed=1)) != sample


def test_sales_sample_is_representative_of_each_stratum(spark, medium_dir):
    with connect(medium_dir) as connection:
        population = connection.sql(
            f"""SELECT coalesce(amount_fault, 'clean'), count(*) OVER (PARTITION BY amount_fault),
                       COLUMNS('^sls_')
                FROM ({crosscheck.load_statement("sales_faults")})"""
        ).fetchall()
    sampled_rows = sales_review_sample(spark, medium_dir).collect()
    assert to_multiset(sampled_rows) <= to_multiset(population)
    for stratum, size in Counter(row[0] for row in population).items():
        stratum_sample, stratum_population = (
            [row for row in rows if row[0] == stratum]
            for rows in (sampled_rows, population)
        )
        assert len(stratum_sample) == min(size, 200)
        for get_attribute in (lambda row: row[4], lambda row: str(row[5]).strip()[:4]):
            sample_counts, population_counts = Counter(
                map(get_attribute, stratum_sample)
            ), Counter(map(get_attribute, stratum_population))
            assert all(
                abs(sample_counts[v] / len(stratum_sample) - n / size) <= 0.15
                for v, n in population_counts.items()
            )
