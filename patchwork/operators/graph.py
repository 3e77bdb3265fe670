"""Connected components of an undirected graph given as an edge DataFrame.

Edges point from a node to a smaller one and are rewired in alternating steps. The
large-star step hangs every larger neighbour of a node under the smallest node around
it; the small-star step does the same for its smaller neighbours. Both keep the
components, and the graph ends as a forest of stars: each node has one edge, to the
smallest node of its component. The number of rounds grows with the logarithm of the
longest chain, and the loop runs until the stars are reached, however many it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwork.session import write_round


def _hang(edges: DataFrame, keep) -> DataFrame:
    """For edges (u, v), the edges from each v that `keep` selects, and from u itself
    when it is not the smallest, to the smallest node around u."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    moved = edges.join(smallest, "u").where(keep).select(F.col("v").alias("node"), "root")
    own = smallest.select(F.col("u").alias("node"), "root")
    return moved.unionByName(own).where("node != root").distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node under the smallest node around it."""
    both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
        edges.select(F.col("root").alias("u"), F.col("node").alias("v"))
    )
    return _hang(both, F.col("v") > F.col("u"))


def small_star(edges: DataFrame) -> DataFrame:
    """Hang the smaller neighbours of every node, and the node, under the smallest."""
    return _hang(edges.select(F.col("node").alias("u"), F.col("root").alias("v")), F.lit(True))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node has a single edge down, and none that is pointed to has one."""
    ends = edges.select("node", "root").unionByName(
        edges.select(F.col("root").alias("node"), F.lit(None).cast(edges.schema["root"].dataType).alias("root"))
    )
    per_node = ends.groupBy("node").agg(
        F.min("root").alias("lo"), F.max("root").alias("hi"), F.max(F.col("root").isNull()).alias("is_root")
    )
    return per_node.where((F.col("lo") != F.col("hi")) | (F.col("lo").isNotNull() & F.col("is_root"))).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Columns `node`, `component` (smallest node of its component) for every node
    on an edge. Edges with a null end are ignored."""
    ends = write_round(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")).distinct()
    )
    stars = ends.where("node != root")
    while not _is_star_forest(stars):
        stars = write_round(small_star(large_star(stars)))
    roots = stars.select("root").unionByName(ends.where("node = root").select("root")).distinct()
    alone = roots.join(stars.select(F.col("node").alias("root")), "root", "left_anti")
    return stars.select("node", F.col("root").alias("component")).unionByName(
        alone.select(F.col("root").alias("node"), F.col("root").alias("component"))
    )
