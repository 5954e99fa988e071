"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from cupel.llm.bpe import compile_lexicon, encode_documents
from cupel.llm.corpus import semi_join_ids
from cupel.llm.cross_entropy import cross_entropy_difference
from cupel.llm.decontamination import find_leaks
from cupel.llm.expressions import null_to_empty
from cupel.llm.importance import importance_resample
from cupel.llm.jaccard_join import find_similar_groups
from cupel.llm.line_dedup import drop_duplicate_lines
from cupel.llm.pseudonyms import pseudonymize
from cupel.llm.quality_rules import BASE_RULES, evaluate_quality
from cupel.llm.randomness import RandomnessModel, generate_labelled_samples
from cupel.llm.secret_scan import RANDOM_KIND, scan_secrets
from cupel.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from cupel.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# If this config is unset, a public secret is used, which is only suitable for demos.
SECRET_CONF = "spark.cupel.pseudonyms.secret"
_DEMO_SECRET = "trial run"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Read the end-of-word BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.read(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    The target distribution is that of the high-quality, non-toxic documents. The sample size is the
    number of high-quality documents in the corpus, as estimated from the labels.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    sample_size = round((labels.agg(avg("quality")).first()[0] or 0) * docs.count())
    return importance_resample(docs, _filter_labelled_good(docs, labels), sample_size)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a URL rule or its host's links."""
    return filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern-based ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = RandomnessModel.train(generate_labelled_samples(docs))

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(docs, model).select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        _sha256(_format_spans(pattern_spans)).alias("base_sha256"),
        _format_spans("secrets").alias("spans"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    vocabulary = read_vocabulary(spark)
    lexicon = compile_lexicon(docs, vocabulary)
    return encode_documents(docs, vocabulary, lexicon, with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, failed quality rules and ``kept`` flag."""
    quality_df = evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "quality.*"
    )
    base_rules = lit([rule.name for rule in BASE_RULES])
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.9, three-word shingles)."""
    return find_similar_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, similarity=0.9
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's loss under a high-quality model minus that under a full-corpus model."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return cross_entropy_difference(docs, _filter_labelled_good(docs, labels))


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with its PII count and spans."""
    secret = spark.conf.get(SECRET_CONF, _DEMO_SECRET)
    return pseudonymize(read_table(spark, sf_dir, "documents"), secret).select(
        "doc_id",
        "text",
        size("pii").cast("bigint").alias("n_pii"),
        _format_spans("pii").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop previously seen lines and return per-document line counts and a digest of the result."""
    return drop_duplicate_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def _filter_labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return semi_join_ids(
        docs, labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    )


def _format_spans(spans: Column | str) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def _sha256(text: Column | str) -> Column:
    return sha2(null_to_empty(text), 256)
