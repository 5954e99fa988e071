"""Allow or block web pages by URL rules, falling back to host reputation from the link graph."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    regexp_extract,
    when,
    zeroifnull,
)

from cupel.functions.columns import first_match
from cupel.llm.expressions import ascii_lower, find_matches, null_to_empty
from cupel.llm.link_graph import SCORE_COLUMNS, propagate_trust
from cupel.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Run :func:`apply_rules`, fill in missing verdicts, and add ``trust`` and ``distrust``.

    The longest rule matching ``url`` applies, with ties going to the first. A host is a trust seed
    if the rules allow most of its pages, and a distrust seed if they block most. Seed scores are
    propagated over the links in ``html``. A page with no matching rule is blocked if its host's
    distrust is at least ``min_distrust`` and exceeds its trust; hosts unreachable from any seed
    are allowed. Scores are underestimated by at most ``tolerance``, which should be well below
    ``min_distrust``.

    Returns one row per input row, even for null or duplicate ids. A URL that is null or lacks
    ``://`` gets an empty host and path, is excluded from the graph, and is allowed. Null HTML has
    no links. Other columns are ignored. Empty input gives empty output.
    """
    labelled = apply_rules(pages, rules)
    scores = propagate_trust(
        extract_host_links(pages), _select_seed_hosts(labelled), damping, tolerance
    )
    is_suspect = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_suspect, BLOCK).otherwise(ALLOW))
    return join_lookup(labelled, scores, "host").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        *(zeroifnull(score).alias(score) for score in SCORE_COLUMNS),
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    cases = [
        (
            ((host == rule.host) | host.endswith("." + rule.host))
            & path.startswith(rule.path),
            rule,
        )
        for rule in longest_first
    ]
    parsed_urls = pages.select(
        "page_id",
        _extract_host("url").alias("host"),
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    return parsed_urls.select(
        "*",
        first_match((cond, rule.name) for cond, rule in cases)
        .cast("string")
        .alias("rule"),
        first_match((cond, rule.verdict) for cond, rule in cases)
        .cast("string")
        .alias("verdict"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` to ``target`` host edges from each page's anchor tags."""
    targets = array_distinct(find_matches(col("html"), _LINKED_HOST_PATTERN, 1))
    return (
        pages.select(
            _extract_host("url").alias("source"), explode(targets).alias("target")
        )
        .withColumn("target", ascii_lower(col("target")))
        .filter(col("source") != "")
    )


def _extract_host(url_col: str) -> Column:
    return ascii_lower(
        regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def _select_seed_hosts(labelled: DataFrame) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return (2 * count_if(col("verdict") == verdict) > count("*")).cast("double")

    by_host = labelled.filter(col("host") != "").groupBy("host")
    return by_host.agg(
        has_majority(ALLOW).alias("trust"), has_majority(BLOCK).alias("distrust")
    )
