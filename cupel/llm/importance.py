"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from cupel.llm.batches import (
    Batches,
    hash_strings,
    map_chunks,
    map_texts,
    mix_hashes,
    split_words,
)
from cupel.llm.corpus import select_texts
from cupel.operators.ranking import with_row_numbers
from cupel.sources.scratch import scratch_table

# The value used in the paper. Much larger values overfit a small target corpus.
DEFAULT_NUM_BUCKETS = 10_000


def importance_resample(
    raw: DataFrame,
    target: DataFrame,
    k: int,
    n_buckets: int = DEFAULT_NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents from ``raw`` without replacement, weighted to resemble ``target``.

    Returns every row's ``doc_id``, ``n_features`` and ``log_weight`` from
    :func:`importance_weights`, plus ``rank`` and ``selected`` from :func:`gumbel_top_k`.
    """
    return gumbel_top_k(
        scratch_table(importance_weights(raw, target, n_buckets)), k, seed
    )


def importance_weights(
    raw: DataFrame, target: DataFrame, n_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Compute each raw row's ``log_weight``, the log-likelihood ratio of the target to the raw model.

    Both models are bags of lowercase unigrams and bigrams, hashed into ``n_buckets`` buckets and
    counted over their whole corpus. The target model is smoothed towards the raw model, so a feature
    is never favoured just for being rare. As a result, every weight is 0 if the target is empty.

    Rows are scored independently, so ids may be null or duplicated. A null, empty or blank text has
    no features and a null weight. Other columns are ignored.
    """
    raw_counts = _count_features(raw, n_buckets) + 1
    raw_model = raw_counts / raw_counts.sum()
    target_counts = _count_features(target, n_buckets)
    prior = min(n_buckets, max(target_counts.sum(), 1))
    target_model = (target_counts + prior * raw_model) / (target_counts.sum() + prior)
    log_ratios = raw.sparkSession.sparkContext.broadcast(
        np.log(target_model / raw_model)
    )

    def compute_weights(texts: pa.Array) -> list:
        features, row_indices = _hash_features(texts, n_buckets)
        n_features = np.bincount(row_indices, minlength=len(texts))
        weights = np.bincount(row_indices, log_ratios.value[features], len(texts))
        return [n_features, pa.array(weights, pa.float64(), mask=n_features == 0)]

    return map_texts(
        select_texts(raw), compute_weights, "n_features long, log_weight double"
    )


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a ``rank`` by ``log_weight`` plus Gumbel noise, and flag the top ``k`` as ``selected``.

    The noise is a hash of ``seed`` and ``doc_id``, so task retries are deterministic. Ranking is
    distributed across all tasks, so ``k`` may be most of the corpus. Ties go to the smaller id, and
    duplicate rows get consecutive ranks. Null weights rank last and are never selected.
    """
    noisy_weight = col("log_weight") + _gumbel_noise(xxhash64(lit(seed), "doc_id"))
    order = [noisy_weight.desc_nulls_last(), asc_nulls_last("doc_id")]
    ranked = with_row_numbers(weighted.drop("rank"), order, "rank")
    return ranked.withColumn(
        "selected", (col("rank") <= k) & col("log_weight").isNotNull()
    )


def _gumbel_noise(random_bits: Column) -> Column:
    uniform = (shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    return -log(-log(uniform))


def _hash_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram."""
    words = split_words(pc.utf8_lower(texts))
    unigrams = hash_strings(words.distinct)[words.codes]
    is_bigram = words.rows[1:] == words.rows[:-1]
    hashes = np.concatenate(
        [unigrams, (mix_hashes(unigrams[:-1]) + unigrams[1:])[is_bigram]]
    )
    row_indices = np.concatenate([words.rows, words.rows[1:][is_bigram]])
    return (hashes % np.uint64(n_buckets)).astype(np.int64), row_indices


def _count_features(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the features in each hash bucket.

    Each task emits at most one row per bucket, and only the totals are collected to the driver.
    """

    def count_partition(chunks: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in chunks:
            counts += np.bincount(
                _hash_features(chunk["text"], n_buckets)[0], minlength=n_buckets
            )
        yield pa.record_batch({"bucket": np.arange(n_buckets), "count": counts}).filter(
            counts > 0
        )

    totals = (
        map_chunks(select_texts(docs), count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )
