"""Propagate trust and distrust over the host link graph using personalised PageRank.

Trust propagates along links, since good hosts rarely link to bad ones (Gyöngyi et al., "Combating
Web Spam with TrustRank", 2004). Distrust propagates in reverse, to the hosts that link to bad ones
(Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cupel.operators.joins import join_lookup
from cupel.operators.shaping import union_all
from cupel.sources.scratch import materialize_and_count, scratch_table

SCORE_COLUMNS = ("trust", "distrust")


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``edges`` has ``source`` and ``target`` columns. Edges are deduplicated, and nulls and self-loops
    are ignored. ``seeds`` has ``host`` and its initial ``trust`` and ``distrust``. A host's score is
    its initial value plus ``damping`` times the sum of its neighbours' degree-normalized scores.
    This is personalised PageRank in units of one seed, so thresholds are independent of graph size.

    Each iteration propagates only the mass received in the previous one, until the total that
    remaining iterations could add is at most ``tolerance``. The tolerance is also in units of one
    seed, so it bounds how far any score is underestimated regardless of the number of seeds. Each
    iteration is materialized to shared storage, and high-degree hosts are salted.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1), and tolerance must be positive")
    transitions = _build_transitions(edges)
    initial_scores = seeds.unpivot("host", list(SCORE_COLUMNS), "score", "mass").filter(
        col("mass") > 0
    )
    delta, delta_mass = materialize_and_count(
        scratch_table, initial_scores, F.sum("mass")
    )

    deltas = [delta]
    while delta_mass and delta_mass * damping / (1 - damping) > tolerance:
        next_delta = (
            join_lookup(transitions, delta, ["score", "host"], "inner")
            .groupBy(col("next").alias("host"), "score")
            .agg(F.sum(col("mass") * damping / col("degree")).alias("mass"))
        )
        delta, delta_mass = materialize_and_count(
            scratch_table, next_delta, F.sum("mass")
        )
        deltas.append(delta)

    return (
        union_all(deltas)
        .groupBy("host")
        .pivot("score", list(SCORE_COLUMNS))
        .sum("mass")
        .fillna(0.0)
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build the ``host`` to ``next`` transitions for each score, with the host's out-degree."""
    distinct_edges = (
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    transitions = scratch_table(
        distinct_edges.selectExpr(
            "stack(2, 'trust', source, target, 'distrust', target, source) AS (score, host, next)"
        )
    )
    degrees = transitions.groupBy("score", "host").agg(count("*").alias("degree"))
    return scratch_table(
        join_lookup(
            transitions, degrees, ["score", "host"], "inner", counted_by="degree"
        )
    )
