"""Connected components of an undirected graph given as an edge DataFrame.

The edges are rewritten by alternating star operations (Kiveris et al., 2014)
until every component is a star around its smallest node.  A large star links the
larger neighbours of each node to the smallest node it knows, a small star does
so for the smaller ones.  Both keep the graph's components, and together they
need O(log^2 n) rounds for any order of the nodes, so there is no cap on rounds.
Each operation is one aggregation and one join; the driver sees two numbers a
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muniflow.session import materialize


def _to_smallest(pairs: DataFrame, also_self: bool) -> DataFrame:
    """Link every ``b`` that stands beside an ``a`` to the smallest node around that ``a``."""
    low = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    linked = pairs.join(low, "a").filter((F.col("b") > F.col("a")) | F.lit(also_self)).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if also_self:
        linked = linked.unionByName(low.select("a", F.col("low").alias("b")))
    return linked.filter(F.col("a") != F.col("b")).distinct()


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node."""
    given = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()))
    stars = given.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        large = _to_smallest(stars.unionByName(_reversed(stars)), also_self=False)
        stars = materialize(_to_smallest(large, also_self=True))
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
