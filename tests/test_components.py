"""Tests for connected components against a set-merging reference implementation."""

import random
from itertools import pairwise

from cupel.operators.components import connected_components
from tests.compare import to_multiset


def _merged(edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]


def test_matches_reference_on_chain_star_and_random_graphs(frame):
    rng = random.Random(4)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(2**40, node) for node in range(1000, 1200)]
    random_edges = [(rng.randint(-90, -1), rng.randint(-90, -1)) for _ in range(60)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5] + [(5000, 5000)]
    assert to_multiset(
        connected_components(frame(edges, "a bigint, b bigint"))
    ) == to_multiset(_merged(edges))


def test_self_loops_and_null_endpoints_produce_no_rows(frame):
    assert connected_components(frame([(1, 1), (2, None)], "a int, b int")).isEmpty()


def test_query_planning_stays_fast_over_many_iterations(spark):
    chain_df = spark.range(200_000).selectExpr("id", "id + 1 AS next")
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert to_multiset(sizes_df) == to_multiset([(0, 200_000)])
