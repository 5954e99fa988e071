"""Rule-based quality filtering: a table of thresholds compiled into one Spark projection."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm.expressions import WORD_PATTERN, let, find_matches, null_to_empty

SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words of English, French, German and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not
    de la le et les des en un du une que est pour qui dans par pas sur au avec
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y los se del las un por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count from :func:`quality`, or on its ratio to the ``per`` count."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. Ratios are cross-multiplied, so 0/0 always passes."""
        total = counts[self.per] if self.per else lit(1)

        def compare_to_bound(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(1_000_000)
            return counts[self.count] * ratio.denominator - total * ratio.numerator

        too_low = (
            lit(False) if self.at_least is None else compare_to_bound(self.at_least) < 0
        )
        too_high = (
            lit(False) if self.at_most is None else compare_to_bound(self.at_most) > 0
        )
        return too_low | too_high


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def quality(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of text statistics, the names of the ``failed_rules``, and a ``kept`` flag.

    Words are delimited by ASCII whitespace, and lines without words are ignored. The statistics are
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_stop_words``, ``n_repeat_words`` (words in any trigram that occurs more than once),
    ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
    ``n_ellipsis_lines``. Null text is treated as empty. Runs in O(n log n) in the text length.
    """

    def compute_stats(parts: Column) -> Column:
        return _compute_text_stats(
            parts["text"], parts["words"], parts["lines"], stop_words
        )

    def apply_rules(counts: Column) -> Column:
        names = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        return let(
            F.filter(names.cast("array<string>"), lambda name: name.isNotNull()),
            lambda failed: counts.withField("failed_rules", failed).withField(
                "kept", size(failed) == 0
            ),
        )

    non_null_text = null_to_empty(text)
    parts = struct(
        non_null_text.alias("text"),
        find_matches(non_null_text, WORD_PATTERN).alias("words"),
        F.filter(
            split(non_null_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    return let(let(parts, compute_stats), apply_rules)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add or replace a ``quality`` column with the result of :func:`quality` on ``text``.

    Rows are evaluated independently, so ids may be null or duplicated. Empty input gives empty output.
    """
    return docs.withColumn("quality", quality("text", rules))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Null and empty texts fail ``too_short``."""
    return docs.filter(quality("text", rules)["kept"])


def _compute_text_stats(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": size(find_matches(text, SYMBOL_PATTERN)),
        "n_capitals": size(find_matches(text, r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda w: w.isin(_expand_word_variants(stop_words)))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+$"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _expand_word_variants(words: Collection[str]) -> list[str]:
    forms = {form for word in words for form in (word, word.capitalize(), word.upper())}
    return sorted(form + suffix for form in forms for suffix in ("", ",", "."))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort by hash to find candidates, then by text to verify."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    # Pack the position into the key's low 32 bits, since integers sort far faster than structs.
    sort_keys = transform(
        sequence(lit(0), size(words) - 3),
        lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos,
    )
    candidate_positions = transform(
        _find_duplicate_entries(sort_keys, lambda key: shiftright(key, 32)),
        lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_trigrams = transform(
        array_distinct(candidate_positions),
        lambda pos: struct(
            concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("at")
        ),
    )
    starts = _find_duplicate_entries(candidate_trigrams, lambda entry: entry["phrase"])[
        "at"
    ]
    repeated_positions = flatten(
        transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(repeated_positions))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return entries with a duplicate ``key``, some of them twice. Entries must sort by that key."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), greatest(size(sorted_entries), lit(1))),
            lambda i: key(get(sorted_entries, i)) == key(get(sorted_entries, i - 1)),
        )
        return flatten(
            transform(
                duplicate_indices,
                lambda i: array(sorted_entries[i - 1], sorted_entries[i]),
            )
        )

    return let(sort_array(entries), find_adjacent_duplicates)
