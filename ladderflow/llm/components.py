"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node ``u``; a table of its own, so that a join with it can split hot nodes."""
    return materialize(edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low")), "components")


def connected(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b): the smallest node it is connected with.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Rounds
    grow with the logarithm of a component's size, and no node's edges are ever
    gathered in one row or task. Nodes without an edge to another are left out.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "components")
    before = None
    while True:
        sign = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if sign == before or not sign[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = sign
        both = edges.union(edges.select("v", "u"))
        large = materialize(both.join(_to_smallest(both), F.col("u") == F.col("node")).where("v > u")
                            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct(), "components")
        small = large.join(_to_smallest(large), F.col("u") == F.col("node"))
        edges = materialize(small.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                           F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
                            .select("e.*").where("u <> v").distinct(), "components")
