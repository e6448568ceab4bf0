"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, bigint); component is the smallest node reachable.

    In each round every node points to the neighbour (or itself) that comes first in a
    hashed order, and the nodes that point to one node become that node.  The hashed order
    makes the number of edges fall by a steady share on any graph, long chains included.
    Rounds are checkpointed in the shared folder, so a lost executor repeats none of them.
    """
    work_root(edges.sparkSession)  # names the checkpoint folder
    rounds = []
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        parents = first.select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("parent")).checkpoint()
        rounds.append(parents)
        to = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent"))
        edges = (edges.join(to("a"), "a").join(to("b"), "b").where("a_parent <> b_parent")
                 .select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b")).distinct().checkpoint())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0]
    for later in rounds[1:]:
        step = later.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        found = found.join(step, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
    found = found.checkpoint()
    smallest = found.groupBy("parent").agg(F.least(F.min("node"), F.col("parent")).alias("component"))
    return found.join(smallest, "parent").select("node", "component")
