"""Test the built-in corpus queries on the sample tables."""

import pytest

from cupel import crosscheck
from cupel.llm import queries
from tests.compare import assert_matches_sql, to_multiset

PER_DOCUMENT_QUERIES = {
    queries.resampled_documents: "doc_id n_features log_weight rank selected",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.language_model_scores: "doc_id n_tokens target_loss background_loss score",
    queries.pseudonymized_documents: "doc_id text n_pii spans",
    queries.url_verdicts: "page_id host path rule verdict trust distrust",
}


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.near_copy_groups]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), crosscheck.load_statement(query.__name__), medium_dir
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_input_row(spark, small_dir, query):
    result = query(spark, small_dir)
    columns = PER_DOCUMENT_QUERIES[query].split()
    table = queries.read_table(
        spark, small_dir, "pages" if "page_id" in columns else "documents"
    )
    assert result.columns == columns
    assert to_multiset(row[:1] for row in result.collect()) == to_multiset(
        table.select(columns[0])
    )


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = queries.quality_verdicts(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(
        r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        for r in rows
    )
    assert all(r.kept == (r.quality == 1 and not r.base_failed) for r in rows)


def test_benchmark_leaks_include_all_exact_matches(spark, medium_dir):
    docs, items = (
        queries.read_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text
    }
    detected = {row[:2] for row in queries.benchmark_leaks(spark, medium_dir).collect()}
    assert (
        exact_matches
        and exact_matches <= detected
        and len(detected) <= 1.1 * len(exact_matches)
    )
