"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.session import shared_root


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.checkpoint()
    return edges, tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, from the edges ``a`` - ``b``.

    Returns ``id`` and ``component`` for every node of an edge between different nodes.
    Edges are redrawn towards the smallest neighbour, first those to larger nodes and
    then the rest, until only stars are left; that takes a number of steps in the order
    of the logarithm of the graph's size.  Each step is checkpointed.
    """
    shared_root(edges.sparkSession)
    edges, state = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .where("a != b").distinct())
    before = None
    while state != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        before = state
        edges, state = _stored(small)
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
