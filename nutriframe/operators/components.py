"""Connected components of an undirected graph given as an edge list.

Uses the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converges
in O(log^2 n) rounds. Each round is a partially aggregated minimum per node
and a join of edges with those minima, so a node of very high degree costs
one row per task in the aggregation and is split by adaptive skew-join
handling in the join. Edge sets are checkpointed every round, which keeps
the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.config import materialize

MAX_ROUNDS = 100


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_directions(edges)
    mins = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        sym.where(F.col("dst") > F.col("src"))
        .join(mins, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller node, then star each node's smaller neighbours
    # (and the node itself) around their minimum.
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    mins = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    neighbours = oriented.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    selves = mins.select("src", F.col("m").alias("dst"))
    return neighbours.unionByName(selves).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge already points from a node to its component's root.

    After a small-star step every edge runs from a larger to a smaller node.
    If, in addition, no node has two outgoing edges and no edge leaves a node
    that an edge enters, each component is a star around its smallest node,
    which is exactly the answer. Both tests are exact (no hashing) and cost
    one aggregation each; the hot centre of a large star is pre-aggregated
    by the distinct before it is shuffled.
    """
    if not edges.groupBy("src").count().where(F.col("count") > 1).isEmpty():
        return False
    entered = edges.select(F.col("dst").alias("src")).distinct()
    return entered.join(edges.select("src"), "src", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``src`` and
    ``dst`` of the same type (orderable, for example strings in code-point
    order). Returns ``node, component``; a node without edges is its own
    component.
    """
    current = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    for _ in range(MAX_ROUNDS):
        current = materialize(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    # After convergence every edge points from a node to its component's minimum.
    pointers = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (
        nodes.join(pointers, nodes["node"] == pointers["src"], "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
