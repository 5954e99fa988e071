"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from cupel.operators.joins import LookupTable
from cupel.sources.scratch import materialize_and_count, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in two-column ``edges`` to its smallest reachable node, ``component``.

    The smallest node of each component is omitted from the result.

    Edges point from the larger node to the smaller and are rewired until each component is a
    star, using the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Paths shrink by a constant factor in each iteration, the edge count never grows, and a
    high-degree node is handled like any hot key.
    """
    src, dst = edges.columns
    directed_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges, num_changed = materialize_and_count(
        scratch_table, directed_edges, count("*")
    )
    while num_changed:
        edges, num_changed = materialize_and_count(
            scratch_table, _rewire_edges(edges), count_if("moved")
        )
    return edges.select("node", col("parent").alias("component"))


def _rewire_edges(edges: DataFrame) -> DataFrame:
    min_parents = LookupTable(
        edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )
    # Small-star step: keep each node's smallest parent and attach its other parents to that one.
    has_smaller_parent = col("parent") != col("least")
    small_star = min_parents.join(edges).select(
        when(has_smaller_parent, col("parent")).otherwise(col("node")).alias("child"),
        col("least").alias("node"),
        has_smaller_parent.alias("moved"),
    )
    # Large-star step: attach every child to its parent's smallest parent.
    large_star = min_parents.join(
        small_star, like=edges.selectExpr("parent AS node")
    ).select(
        col("child").alias("node"),
        coalesce("least", "node").alias("parent"),
        (col("moved") | col("least").isNotNull()).alias("moved"),
    )
    return large_star.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
