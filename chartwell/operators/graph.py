"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
group-by and a join over the edge list, so no vertex's neighbourhood is ever
gathered into one place, and the number of rounds grows with the logarithm of
the component size rather than with its diameter. The edge list is
checkpointed after every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    spokes = linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return (spokes.unionByName(centre).where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every larger end has one edge and no smaller end is also a larger end.

    Answered by one aggregate over both ends of every edge.
    """
    ends = (edges.select(F.col("u").alias("x"), F.lit(1).alias("leaf_edges"), F.lit(False).alias("centre"))
            .unionByName(edges.select(F.col("v").alias("x"), F.lit(0).alias("leaf_edges"),
                                      F.lit(True).alias("centre"))))
    per_vertex = ends.groupBy("x").agg(F.sum("leaf_edges").alias("leaf_edges"), F.max("centre").alias("centre"))
    bad = per_vertex.agg(F.count_if((F.col("leaf_edges") > 1)
                                    | ((F.col("leaf_edges") >= 1) & F.col("centre"))).alias("bad")).first()
    return bad["bad"] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex on an edge; component = its least vertex.

    ``edges`` has columns ``u`` and ``v`` (any orderable type, no nulls).
    Rounds stop when the edges form one star per component around its least
    vertex: every larger end has exactly one edge, and no smaller end is the
    larger end of another edge.
    """
    current = (edges.where(F.col("u") != F.col("v"))
               .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
               .checkpoint(eager=True))
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    leaves = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(roots)
