"""Test the pipeline end to end on a corpus with one synthetic case per stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from cupel.sources.scratch import scratch_table
from tests.compare import to_multiset
from tests.llm.corpora import generate_text
from tests.odd_tables import to_arrow_table

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, n_lines int"
FOOTER = generate_text(100, 8)
ITEM = generate_text(101, 30)
TEXTS = {
    1: f"{generate_text(1, 100)}\n{FOOTER}",
    2: f"{FOOTER}\n{generate_text(2, 100)}",
    3: generate_text(3, 100).replace(" ", " ## "),
    4: f"{generate_text(1, 100)} with more",
    5: f"{generate_text(5, 60)} {ITEM} {generate_text(6, 60)}",
    6: None,
    7: "",
    8: generate_text(8, 20_000),
    None: generate_text(9, 100),
}


def write(data_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": (rows, INPUT_SCHEMA),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        pq.write_table(
            to_arrow_table(table_rows, StructType.fromDDL(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_document(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, None, "web", len(text or ""), 1, 2


@pytest.fixture
def folder(spark, tmp_path) -> str:
    return write(
        tmp_path, [make_document(*entry) for entry in [*TEXTS.items(), (2, TEXTS[2])]]
    )


def test_each_stage_removes_expected_content(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.STAGES
    input_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in filters:
        docs = scratch_table(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        remaining_ids.append({row.doc_id for row in docs.collect()} - {1, 2, 8, None})
    assert remaining_ids == [{4, 5}, {4, 5}, {5}, set()]

    expected = [
        (1, TEXTS[1]),
        *[(2, generate_text(2, 100))] * 2,
        (8, TEXTS[8]),
        (None, TEXTS[None]),
    ]
    assert to_multiset(docs) == to_multiset(make_document(*entry) for entry in expected)
    encoded = encode(spark, docs, folder).collect()
    assert len(encoded) == 5 and all(
        row.n_tokens == len(row.token_ids) > 100 for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(tmp_path, [])).collect() == []
