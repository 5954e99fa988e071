"""Test URL rules on hand-written cases and trust propagation against a direct linear solve."""

import random

import numpy as np
import pytest

from cupel.llm.link_graph import propagate_trust
from cupel.llm.queries import URL_RULES
from cupel.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    extract_host_links,
)
from tests.compare import to_multiset
from tests.llm.corpora import assert_no_python_udfs

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(frame):
    cases = [
        (
            "http://Example.COM/en/a?x#y",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=/en/", "example.com", "", None, None),
        ("x://É.net/es/\n://b", "É.net", "/es/\n://b", "net/es/", BLOCK),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = frame([(i, case[0], None) for i, case in enumerate(cases)], PAGES_SCHEMA)
    assert to_multiset(apply_rules(pages, URL_RULES)) == to_multiset(
        (i, *c[1:]) for i, c in enumerate(cases)
    )


def test_extracts_only_anchor_links_to_external_hosts(frame):
    html = """<A class=x HREF='//B.test?q'> <a href=http://c.test> <a href="/local">
        <img src="http://d.test/"> <a data-href="http://e.test/"> <a href="mailto:f@f.test">"""
    pages = frame(
        [(1, "http://a.test/", "x" * 500_000 + html), (2, None, html)], PAGES_SCHEMA
    )
    assert to_multiset(extract_host_links(pages)) == to_multiset(
        [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_classifies_hosts_by_propagated_trust_and_distrust(frame):
    links = {
        "good.test": ["news.test"],
        "news.test": ["spam.test"],
        "spam.test": ["victim.test"],
        "farm.test": ["spam.test", "spam.test", "farm.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
        "island.test": [],
    }
    rows = [
        (1, f"http://{host}/", make_html_links(*targets))
        for host, targets in links.items()
    ]
    rows += [rows[3], (None, None, make_html_links("spam.test"))]
    pages = frame(
        [(*row, 1, 2) for row in rows], f"{PAGES_SCHEMA}, host int, verdict int"
    )
    result = filter_urls(
        pages, [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")]
    )
    assert_no_python_udfs(result)
    blocked = {"spam.test", "farm.test", "feeder.test"}
    assert to_multiset(result.select("host", "verdict")) == to_multiset(
        (host, BLOCK if host in blocked else ALLOW)
        for host in [*links, "farm.test", ""]
    )


@pytest.mark.parametrize("domain", ["good.test", "spam.test"])
def test_isolated_seed_hosts_do_not_affect_verdicts(frame, domain):
    rows = [
        (0, "http://spam.test/", None),
        (1, "http://farm.test/", make_html_links("spam.test")),
        (2, "http://feeder.test/", make_html_links("farm.test")),
    ]
    rows += [(3, f"http://site{i}.{domain}/", None) for i in range(2000)]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")]
    result = sorted(
        filter_urls(frame(rows, PAGES_SCHEMA), rules).filter("page_id < 3").collect()
    )
    assert [row.verdict for row in result] == [BLOCK] * 3
    assert [row.distrust for row in result] == pytest.approx([1, 0.85, 0.85**2])


def test_scores_solve_the_pagerank_equations(frame, unassisted):
    rng, n_hosts, damping = random.Random(0), 30, 0.3
    edges = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(120)
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(links: np.ndarray, seed_host: int) -> np.ndarray:
        transitions = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T, np.eye(n_hosts)[seed_host]
        )

    seeds = [(1, 1.0, 0.0), (0, 0.0, 1.0)]
    scores = propagate_trust(
        frame([*edges, (None, 1), (1, None)], "source int, target int", unassisted),
        frame(seeds, "host int, trust double, distrust double", unassisted),
        damping,
    )
    actual = np.zeros((n_hosts, 2))
    for host, *host_scores in scores.collect():
        actual[host] = host_scores
    assert actual[:, 0] == pytest.approx(solve_pagerank(adjacency, 1), abs=1e-3)
    assert actual[:, 1] == pytest.approx(solve_pagerank(adjacency.T, 0), abs=1e-3)


def test_handles_empty_pages_and_empty_rules(frame):
    assert filter_urls(frame([], PAGES_SCHEMA), URL_RULES).collect() == []
    result = filter_urls(frame([(1, "http://a.test/x", None)], PAGES_SCHEMA), [])
    assert to_multiset(result) == to_multiset(
        [(1, "a.test", "/x", None, ALLOW, 0.0, 0.0)]
    )
