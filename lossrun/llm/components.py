"""Connected components of a link table, found by Spark jobs on the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.scratch import Scratch


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``): the smallest node it can reach.

    Every round points each node to the smallest node next to it, then links what it was
    next to with that node, so chains shorten by half or more.
    """
    scratch = Scratch(links.sparkSession)
    edges = scratch.write(links.select("a", "b").where("a <> b").distinct())
    nodes = scratch.write(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = scratch.write(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))  # written, so that the join can split hubs
        # each node and its neighbours hang on the smallest of them
        hung = both.join(least, "a").select(F.col("b").alias("x"), "least").union(least.select("a", "least"))
        new = scratch.write(hung.where("x <> least").select(F.greatest("x", "least").alias("a"), F.least("x", "least").alias("b")).distinct())
        same = new.count() == edges.count() and new.join(edges, ["a", "b"], "left_anti").isEmpty()
        scratch.drop(edges)
        scratch.drop(least)
        edges = new
        if same:
            break
    roots = edges.groupBy("a").agg(F.min("b").alias("component"))
    return scratch.write(nodes.join(roots, nodes.node == roots.a, "left").select("node", F.coalesce("component", "node").alias("component")))
