"""Score documents by the cross-entropy difference between target and background language models.

Implements Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). See
:mod:`cupel.llm.bigram_models` for the model definitions.
"""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide, zeroifnull

from cupel.llm.batches import Batches, lengths_to_offsets
from cupel.llm.bigram_models import MODEL_NAMES, BigramModel, build_size_matched_models
from cupel.llm.corpus import select_texts
from cupel.llm.parcels import (
    MESSAGE_FIELDS,
    decode_messages,
    pack_integers,
    encode_messages,
    unpack_integers,
)
from cupel.llm.word_ids import (
    TARGET_BLOCK,
    WordTable,
    iter_blocks,
    count_words,
    encode,
    find_indices,
    with_shuffle_join_hint,
)
from cupel.sources.scratch import releasing_shuffles, scratch_table

# A task holds one bigram bucket in memory at a time, so the bucket count scales with token count.
_TOKENS_PER_BUCKET = 1_000_000

_LOSS_FIELDS = "doc_id long, n_tokens long, target double, background double"


def cross_entropy_difference(
    docs: DataFrame,
    target_docs: DataFrame,
    min_word_count: int = 2,
    common_share: float = 1e-6,
    head_words: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token. The score is the target loss minus the background loss, so lower
    means more similar to ``target_docs``. The background model is trained on all of ``docs``. The
    shared vocabulary contains every word seen at least ``min_word_count`` times across both
    corpora, regardless of their size; all other words map to a single unknown token.

    Word and bigram counts stay distributed. Up to ``head_words`` of the most frequent words are
    broadcast, as are bigrams that account for at least ``common_share`` of all tokens (at most
    ``1 / common_share`` bigrams). The rest are joined, so no join has a hot key. Neither threshold
    affects the scores. Bigrams are shuffled as packed messages into buckets, and the bucket count
    grows with the corpus.

    Rows are scored individually, so ids may be null or duplicated. Null, empty and blank texts have
    no tokens and null losses. Other columns are ignored. If ``target_docs`` is empty, both models
    are almost untrained and the scores are meaningless.
    """
    texts_df = select_texts(docs)
    target_texts_df = select_texts(target_docs)
    with releasing_shuffles(docs.sparkSession):
        words = count_words(target_texts_df, texts_df, min_word_count, head_words)
        sum_exprs = (zeroifnull(F.sum(model)).alias(model) for model in MODEL_NAMES)
        token_counts = words.counts.agg(*sum_exprs).first().asDict()
        models = build_size_matched_models(token_counts, words.n_ids)

        encoded_df = encode(target_texts_df, texts_df, words)
        n_buckets = _choose_bucket_count(sum(token_counts.values()), words.n_ids)
        bigrams_df = _count_bigrams(encoded_df, words.n_ids, n_buckets)
        unigrams_df = _compute_unigram_stats(bigrams_df, words, models)

    is_common = col("background") >= max(common_share * token_counts["background"], 1)
    common_df, rare_df = (
        bigrams_df.filter(condition) for condition in (is_common, ~is_common)
    )
    word_losses_df = unigrams_df.select(
        "id", *(m.fallback_loss(col(f"{m.name}_spare")).alias(m.name) for m in models)
    )
    in_head = col("id") < words.n_head_ids
    frequent_losses_df, requests_df = _compute_frequent_losses(
        encoded_df.filter(col("block") > TARGET_BLOCK),
        words,
        word_losses_df.filter(in_head),
        _compute_bigram_losses(common_df, unigrams_df, words, models),
        n_buckets,
    )
    rare_losses_df = _compute_bigram_losses(rare_df, unigrams_df, words, models).union(
        word_losses_df.filter(~in_head).select(col("id") + words.n_ids**2, *MODEL_NAMES)
    )
    totals_df = _sum_losses(
        frequent_losses_df,
        _lookup_requested_losses(requests_df, rare_losses_df, n_buckets),
    )
    loss_exprs = (
        try_divide(model, "n_tokens").alias(f"{model}_loss") for model in MODEL_NAMES
    )
    losses_df = totals_df.select("doc_id", "n_tokens", *loss_exprs)
    return losses_df.withColumn("score", col("target_loss") - col("background_loss"))


def _choose_bucket_count(n_tokens: int, n_ids: int) -> int:
    """Return a sufficient bucket count, coprime to ``n_ids`` to spread out each word's bigrams."""
    return next(
        n for n in count(n_tokens // _TOKENS_PER_BUCKET + 1) if math.gcd(n, n_ids) == 1
    )


def _count_bigrams(encoded_df: DataFrame, n_ids: int, n_buckets: int) -> DataFrame:
    """Return the target and background counts of each ``gram`` that repeats in either corpus."""

    def count_per_block(batches: Batches) -> Batches:
        for block in iter_blocks(batches, n_ids):
            yield encode_messages(
                block.number, *np.unique(block.grams, return_counts=True), n_buckets
            )

    def merge_counts(messages: pa.Table) -> pa.Table:
        grams, counts, sizes = decode_messages(messages, n_buckets)
        is_target = np.repeat(messages["block"].to_numpy() == TARGET_BLOCK, sizes)
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        sums = [
            np.bincount(inverse, counts * mask).astype(np.int64)
            for mask in (is_target, ~is_target)
        ]
        return pa.table([unique_grams, *sums], names=["gram", *MODEL_NAMES]).filter(
            np.maximum(*sums) > 1
        )

    buckets = encoded_df.mapInArrow(count_per_block, MESSAGE_FIELDS).groupBy("bucket")
    return scratch_table(
        buckets.applyInArrow(merge_counts, "gram long, target long, background long")
    )


def _compute_unigram_stats(
    bigrams_df: DataFrame, words: WordTable, models: list[BigramModel]
) -> DataFrame:
    """Compute the count (``<model>_count``) and backoff mass (``<model>_spare``) per ``id``."""
    discounted_df = bigrams_df.groupBy(expr(f"gram div {words.n_ids}").alias("id")).agg(
        *(F.sum(m.kept(col(m.name))).alias(f"{m.name}_kept") for m in models)
    )
    count_exprs = (col(m.name).alias(f"{m.name}_count") for m in models)
    backoff_exprs = (
        m.spare(col(m.name), zeroifnull(f"{m.name}_kept")).alias(f"{m.name}_spare")
        for m in models
    )
    joined_df = words.counts.join(
        with_shuffle_join_hint(discounted_df, words.n_ids), "id", "left"
    )
    return scratch_table(joined_df.select("id", *count_exprs, *backoff_exprs))


def _compute_bigram_losses(
    bigrams_df: DataFrame,
    unigrams_df: DataFrame,
    words: WordTable,
    models: list[BigramModel],
) -> DataFrame:
    """Compute the adjustment each ``gram`` makes to its words' backoff losses: its negated gain."""
    in_head = col("id") < words.n_head_ids

    def join_unigram_stat(
        df: DataFrame, word_id_expr: str, stat_name: str
    ) -> DataFrame:
        keyed_df = df.withColumn("id", expr(word_id_expr))
        stats_df = unigrams_df.select(
            "id", *(f"{model}_{stat_name}" for model in MODEL_NAMES)
        )
        head_df = keyed_df.filter(in_head).join(
            broadcast(stats_df.filter(in_head)), "id"
        )
        tail_df = keyed_df.filter(~in_head).join(
            with_shuffle_join_hint(stats_df.filter(~in_head), words.n_ids), "id"
        )
        return head_df.union(tail_df).drop("id")

    with_backoff_df = join_unigram_stat(bigrams_df, f"gram div {words.n_ids}", "spare")
    with_stats_df = join_unigram_stat(with_backoff_df, f"gram % {words.n_ids}", "count")
    loss_exprs = {
        m.name: -m.gain(col(m.name), col(f"{m.name}_spare"), col(f"{m.name}_count"))
        for m in models
    }
    return with_stats_df.withColumns(loss_exprs).select("gram", *MODEL_NAMES)


def _compute_frequent_losses(
    encoded_df: DataFrame,
    words: WordTable,
    head_losses_df: DataFrame,
    common_losses_df: DataFrame,
    n_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-text losses for head words and common bigrams, and lookup requests for the rest.

    A text is identified by its ``block`` and its index within that block (``place``). Request
    messages use that index as the value. Their keys are the remaining bigrams, plus tail words
    encoded as ``n_ids ** 2 + id``.
    """
    n_ids, n_head_ids = words.n_ids, words.n_head_ids
    head_table = head_losses_df.toArrow()
    common_table = common_losses_df.toArrow()
    ids = head_table["id"].to_numpy()
    # Both loss arrays end with a sentinel of 0, which is used for missing keys.
    broadcast_losses = encoded_df.sparkSession.sparkContext.broadcast(
        (
            np.array(
                [
                    np.bincount(ids, head_table[m].to_numpy(), n_head_ids + 1)
                    for m in MODEL_NAMES
                ]
            ),
            np.array([np.append(common_table[m].to_numpy(), 0) for m in MODEL_NAMES]),
            common_table["gram"].to_numpy(),
        )
    )

    def score_blocks(batches: Batches) -> Batches:
        word_losses, gram_losses, common_grams = broadcast_losses.value
        for block in iter_blocks(batches, n_ids):
            indices, _ = find_indices(common_grams, block.grams)
            word_ids = block.grams % n_ids
            losses = word_losses.take(word_ids, axis=1, mode="clip") + gram_losses.take(
                indices, axis=1
            )
            n_texts = len(block.n_tokens)
            sums = (
                np.bincount(block.texts, loss, n_texts).astype(float) for loss in losses
            )
            columns = (
                np.full(n_texts, block.number),
                np.arange(n_texts),
                block.doc_ids,
                block.n_tokens,
            )
            names = ["block", "place", "doc_id", "n_tokens", *MODEL_NAMES]
            yield pa.record_batch([*columns, *sums], names=names)

    def build_requests(batches: Batches) -> Batches:
        *_, common_grams = broadcast_losses.value
        for block in iter_blocks(batches, n_ids):
            _, is_common = find_indices(common_grams, block.grams)
            word_ids = block.grams % n_ids
            text_indices = block.texts
            in_tail = word_ids >= n_head_ids
            keys = np.concatenate(
                [block.grams[~is_common], n_ids**2 + word_ids[in_tail]]
            )
            request_text_indices = np.concatenate(
                [text_indices[~is_common], text_indices[in_tail]]
            )
            yield encode_messages(block.number, keys, request_text_indices, n_buckets)

    frequent_losses_df = encoded_df.mapInArrow(
        score_blocks, f"block long, place long, {_LOSS_FIELDS}"
    )
    return frequent_losses_df, encoded_df.mapInArrow(build_requests, MESSAGE_FIELDS)


def _lookup_requested_losses(
    requests_df: DataFrame, losses_df: DataFrame, n_buckets: int
) -> DataFrame:
    """Return text indices (``places``) and per-bucket loss totals (``sums``) for each request."""
    schema = pa.schema(
        {"block": pa.int64(), "places": pa.binary(), "sums": pa.binary()}
    )

    def build_responses(messages: pa.Table, loss_table: pa.Table) -> pa.Table:
        if not (len(messages) and len(loss_table)):
            return schema.empty_table()
        grams, text_indices, sizes = decode_messages(messages, n_buckets)
        row_indices, is_matched = find_indices(loss_table["gram"].to_numpy(), grams)
        model_losses = [loss_table[model].to_numpy() for model in MODEL_NAMES]
        responses = []
        for block, (start, end) in zip(
            messages["block"], pairwise(lengths_to_offsets(sizes)), strict=True
        ):
            matches = start + np.flatnonzero(is_matched[start:end])
            unique_indices, inverse = np.unique(
                text_indices[matches], return_inverse=True
            )
            sums = np.array(
                [
                    np.bincount(inverse, loss[row_indices[matches]])
                    for loss in model_losses
                ],
                float,
            )
            payload = {
                "places": pack_integers(unique_indices),
                "sums": pack_integers(sums.ravel().view(np.uint64)),
            }
            responses.append({"block": block.as_py(), **payload})
        return pa.Table.from_pylist(responses, schema)

    losses_by_bucket = losses_df.withColumn("bucket", col("gram") % n_buckets).groupBy(
        "bucket"
    )
    cogrouped = requests_df.groupBy("bucket").cogroup(losses_by_bucket)
    return cogrouped.applyInArrow(
        build_responses, "block long, places binary, sums binary"
    )


def _sum_losses(frequent_losses_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Compute each text's total losses by adding the lookup responses to its partial losses."""

    def sum_block_losses(partial_losses: pa.Table, responses: pa.Table) -> pa.Table:
        partial_losses = partial_losses.sort_by("place")
        totals = np.array([partial_losses[model].to_numpy() for model in MODEL_NAMES])
        for response in responses.to_pylist():
            sums = (
                unpack_integers(response["sums"])
                .view(float)
                .reshape(len(MODEL_NAMES), -1)
            )
            totals[:, unpack_integers(response["places"])] += sums
        names = ["doc_id", "n_tokens", *MODEL_NAMES]
        return pa.table(
            [partial_losses["doc_id"], partial_losses["n_tokens"], *totals], names=names
        )

    cogrouped = frequent_losses_df.groupBy("block").cogroup(
        responses_df.groupBy("block")
    )
    return cogrouped.applyInArrow(sum_block_losses, _LOSS_FIELDS)
