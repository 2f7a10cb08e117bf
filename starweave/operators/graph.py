"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.session import stage


def _contracted(edges: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Merge every node into one nearby; returns the map (node, to) and the edges that are left.

    Nodes are ranked at random, anew in each turn, and each goes to the first among
    itself and its neighbours, and from there once more.  However the ids are
    laid out, less than half of the nodes are expected to remain.
    """
    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = ends.groupBy("a").agg(F.min(ranked("b")).alias("to")).select(
        F.col("a").alias("node"), F.least("to", ranked("a")).node.alias("to"))
    first = stage(first, "first")
    step = stage(first.join(first.toDF("to", "further"), "to").select("node", F.col("further").alias("to")), "step")
    moved = edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a <> to_b")
    left = moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
    return step, stage(left, "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a long, b long) with the smallest node it can reach.

    Returns (node, component).  Neighbours are merged until no edge is left, which
    takes turns in proportion to the logarithm of the number of nodes, long chains
    included; each is saved before the next.  Edges with a null end are ignored.
    """
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stage(edges.distinct(), "edges")
    maps = []
    while not maps or not edges.isEmpty():
        step, edges = _contracted(edges, len(maps))
        maps.append(step)

    def chain(first: DataFrame, then: DataFrame) -> DataFrame:
        return (first.join(then.toDF("to", "further"), "to", "left")
                .select("node", F.coalesce("further", "to").alias("to")))

    merged = reduce(chain, maps)
    names = merged.groupBy("to").agg(F.min("node").alias("component"))
    return merged.join(names, "to").select("node", "component")
