"""Connected components of an edge table in logarithmically many rounds.

Alternates two steps until the edges stop changing (Kiveris and others,
"Connected Components in MapReduce and Beyond", 2014): a large star links every
larger neighbour of a node to the smallest node around it, a small star does
the same for the smaller neighbours. At the end each node has one edge, to the
smallest node of its component. Neighbours are never gathered in a list: a step
is a minimum per node (combined before the shuffle) joined back to the edges,
and a node with very many edges is a skewed join key, which adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentime.session import staged


def _stars(edges: DataFrame) -> DataFrame:
    """Edges (a, b), a the larger node of each, after a large and a small star."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    large = large.distinct()
    below = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(below, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(below.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node of the edge table: ``node`` and ``component``, the
    smallest node reachable from it.

    Nodes may be of any type that Spark orders (numbers, strings, structs).
    Edges have no direction; repeated edges and loops change nothing (a node
    with only a loop is a component of its own), edges with a null end are
    left out."""
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    ends = staged(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links, before = ends.where("a <> b"), None
    while (now := tuple(links.agg(*mark).first())) != before:
        links, before = staged(_stars(links), "stars"), now
    return (
        links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        .unionByName(
            ends.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component")).join(
                links.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_anti"
            )
        )
    )
