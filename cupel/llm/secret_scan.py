"""Detect keys, tokens and passwords in text using only built-in Spark functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cupel.llm.expressions import let, match_end_offsets, find_matches, null_to_empty
from cupel.llm.randomness import RandomnessModel


class SecretPattern(NamedTuple):
    """A detection rule: ``regex`` must capture at least ``min_length`` characters in ``group``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether the captured group meets the minimum length."""
        return length(regexp_extract(match, self.regex, self.group)) >= self.min_length


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are in code points, and ends are exclusive. Every match of :data:`SECRET_PATTERNS`
    produces a span. A run of at least ``min_length`` key characters is reported as ``random`` if
    it contains a letter, its log-likelihood ratio (random string vs. identifier) is at least
    ``min_log_ratio`` nats, and no pattern matches the exact same span. Spans of different kinds
    may overlap. They are sorted by start, then by pattern order, with ``random`` last.

    Each row is scanned independently and in full, so ids may be null or duplicated. Null or empty
    text has no secrets. An existing ``secrets`` column is replaced. Empty input gives empty output.
    """
    combined_regex = "|".join(f"(?:{pattern.regex})" for pattern in SECRET_PATTERNS)

    def looks_random(candidate: Column) -> Column:
        return (
            (model.log_likelihood_ratio(candidate) >= min_log_ratio)
            & candidate.rlike("[A-Za-z]")
            & ~candidate.rlike(f"^(?:{combined_regex})$")
        )

    text = null_to_empty("text")
    rules = [
        (pattern.kind, pattern.regex, pattern.accepts) for pattern in SECRET_PATTERNS
    ]
    rules.append((RANDOM_KIND, rf"(?<![\w+/-])[\w+/-]{{{min_length},}}", looks_random))
    spans = concat(
        *(_find_spans(text, priority, *rule) for priority, rule in enumerate(rules))
    )
    fields = "kind", "start", "end"
    secrets = transform(
        sort_array(spans), lambda s: struct(*(s[f].alias(f) for f in fields))
    )
    return docs.withColumn("secrets", secrets)


def _find_spans(
    text: Column,
    priority: int,
    kind: str,
    regex: str,
    accepts: Callable[[Column], Column],
) -> Column:
    """Return the spans of accepted matches.

    Computing offsets takes a second regex pass, which most texts skip as they have no such match.
    """

    def to_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "order": priority,
            "end": end,
            "kind": kind,
        }
        return when(
            accepts(match), struct(*(lit(v).alias(k) for k, v in fields.items()))
        )

    def build_spans(matches: Column) -> Column:
        spans = zip_with(matches, match_end_offsets(text, regex, matches), to_span)
        accepted = F.filter(spans, lambda span: span.isNotNull())
        return when(exists(matches, lambda m: accepts(m)), accepted).otherwise(array())

    return let(find_matches(text, regex), build_spans)
