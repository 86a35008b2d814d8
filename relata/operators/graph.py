"""Connected components of an edge list, as distributed DataFrame rounds.

Alternates the large-star and small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): every round is an aggregate
(the smallest neighbour of each node) and a join back to the edges, so no
component is ever gathered into one task, and hot nodes are pre-aggregated
map-side. Edges and smallest neighbours are written to the checkpoint area
before they are joined. This cuts the lineage, lets a lost executor resume
from the last step, and lets adaptive execution split the join at a hot node,
which it does only for inputs that come straight from a shuffle. The rounds
stop when every edge joins a node to the root of a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.session import materialize


def _oriented(df: DataFrame, x: str, y: str) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self-loops and repeats removed."""
    return (
        df.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    smallest = materialize(smallest, "smallest")
    out = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _oriented(out, "x", "y")


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = materialize(edges.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    moved = edges.join(smallest, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    own = smallest.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return _oriented(moved.unionByName(own), "x", "y")


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and that neighbour has none."""
    per_node = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if per_node.where(F.col("n") > 1).limit(1).count() > 0:
        return False
    non_roots = edges.select(F.col("a").alias("b")).distinct()
    return edges.join(non_roots, "b", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Maps every node of ``edges`` to the smallest node of its component.

    ``src`` and ``dst`` hold node ids of one orderable type; a row with
    ``src == dst`` just declares a node. Returns ``node, component``.
    """
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))) \
        .where(F.col("node").isNotNull()).distinct()
    current = materialize(_oriented(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), src, dst),
                          "components")
    while not _is_star_forest(current):
        current = materialize(_large_star(current), "components")
        current = materialize(_small_star(current), "components")
    parent = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(parent, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
