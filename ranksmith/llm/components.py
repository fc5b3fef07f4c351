"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranksmith.llm.common import written


def _relinked(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node next to it.

    The smallest neighbour is a partial aggregate and meets the edges in a join,
    so a node with very many edges needs no task of its own.
    """
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = near.join(lowest, "a")
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    ``edges`` has two bigint columns, in any direction, repeated or not; nodes
    without an edge to another node, and edges with a null, are left out.
    Alternates between linking larger neighbours and smaller neighbours to the
    smallest one until all edges point at it, which takes about as many rounds
    as the logarithm of the longest path.
    """
    first, second = edges.columns
    pairs = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    pairs = written(pairs.where("a != b").distinct(), "components")
    state = None
    while True:
        pairs = written(_relinked(_relinked(pairs, larger=True), larger=False), "components")
        new = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
