"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns. All stages accept empty input; see the operator
docstrings for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from cupel.llm.bpe import compile_lexicon, encode_documents
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.jaccard_join import drop_near_duplicates
from cupel.llm.line_dedup import drop_duplicate_lines
from cupel.llm.quality_rules import drop_low_quality
from cupel.llm.queries import read_table, read_vocabulary
from cupel.sources.scratch import scratch_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and recompute ``n_chars``. No rows are dropped."""
    deduplicated_df = drop_duplicate_lines(docs, with_counts=False)
    if "n_chars" in docs.columns:
        return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))
    return deduplicated_df


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens."""
    vocabulary = read_vocabulary(spark)
    encoded_df = encode_documents(docs, vocabulary, compile_lexicon(docs, vocabulary))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
