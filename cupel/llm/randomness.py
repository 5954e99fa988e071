"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    instr,
    left,
    lit,
    lower,
    pmod,
    right,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    stack,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from cupel.llm.corpus import select_texts, semi_join_ids
from cupel.llm.expressions import array_sum, constant_array, let, find_matches

# State 0 represents both the start of a string and any character outside this alphabet.
_ALPHABET = ascii_letters + digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1

_WORDS_PER_IDENTIFIER = 3


@dataclass(frozen=True)
class RandomnessModel:
    """Log probability ratios (random to ordinary) for each character transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both models by counting the transitions in ``sample`` for each ``is_random`` label.

        Uses add-one smoothing and ignores rows with nulls. Without samples the models are equal,
        so nothing scores as random. At most two rows per transition are collected to the driver.
        """
        transitions = samples.filter(col("is_random").isNotNull()).select(
            col("is_random").cast("int"),
            explode(_encode_transitions(col("sample"))).alias("step"),
        )
        counts = np.ones((2, _NUM_STATES, _NUM_STATES))
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random].flat[transition] += count
        ordinary_log_probs, random_log_probs = np.log(
            counts / counts.sum(axis=2, keepdims=True)
        )
        return cls(
            tuple((random_log_probs - ordinary_log_probs).round(3).ravel().tolist())
        )

    def log_likelihood_ratio(self, text: Column) -> Column:
        """Return the log-likelihood ratio (random to ordinary) of ``text``, in nats."""
        return let(
            constant_array(self.log_ratios),
            lambda table: array_sum(
                transform(
                    _encode_transitions(text), lambda transition: table[transition]
                ),
                0.0,
            ),
        )


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 2000, per_doc: int = 20
) -> DataFrame:
    """Generate synthetic training data from up to ``max_docs`` unlabelled documents, sampled by hash.

    Each document yields up to ``per_doc`` samples per label. Ordinary samples are its words joined
    in common naming conventions, or plain numbers. Random samples are digests in common encodings.
    """
    texts = select_texts(docs)
    sampled_ids = texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_docs)
    words = col("words")
    sample_index = col("number")
    identifier_words = F.slice(
        words, sample_index * _WORDS_PER_IDENTIFIER + 1, _WORDS_PER_IDENTIFIER
    )
    sources = (
        semi_join_ids(texts, sampled_ids)
        .select("doc_id", find_matches(lower("text"), "[a-z]+").alias("words"))
        .withColumn("number", explode(sequence(lit(0), lit(per_doc - 1))))
        .select(
            identifier_words.alias("words"), xxhash64("doc_id", "number").alias("draw")
        )
        .filter(size(words) == _WORDS_PER_IDENTIFIER)
    )

    def choose_by_hash(choices: list[Column]) -> Column:
        return array(*choices)[pmod("draw", lit(len(choices))).cast("int")]

    ordinary_sample = choose_by_hash(_generate_identifiers(words, col("draw")))
    random_sample = choose_by_hash(_keys(sha2(col("draw").cast("string"), 256)))
    labelled = stack(lit(2), ordinary_sample, lit(False), random_sample, lit(True))
    return sources.select(labelled.alias("sample", "is_random"))


def _generate_identifiers(words: Column, seed: Column) -> list[Column]:
    capitalised = transform(words, lambda word: initcap(word))
    number = shiftrightunsigned(seed, 8).cast("string")
    return [
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        array_join(capitalised, ""),
        upper(array_join(words, "")),
        upper(array_join(words, "_")),
        concat(array_join(words, "_"), right(number, lit(2))),
        concat_ws("-", capitalised, right(number, lit(4)), left(number, lit(4))),
        number,
    ]


def _keys(hex_digest: Column) -> list[Column]:
    base64 = left(F.base64(unhex(hex_digest)), lit(40))
    alphanumeric = translate(base64, "+/", "")
    return [
        left(hex_digest, lit(32)),
        upper(left(hex_digest, lit(32))),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]


def _encode_transitions(text: Column) -> Column:
    """Encode each (previous, current) character pair as a flat index into the transition matrix."""

    def to_transition_indices(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    chars = find_matches(text, "(?s).")
    return let(
        transform(chars, lambda char: instr(lit(_ALPHABET), char)),
        to_transition_indices,
    )
