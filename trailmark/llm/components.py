"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.workspace import Scratch, materialize


def connected_components(links: DataFrame, turns: int | None = None) -> DataFrame:
    """``node``, ``component``: the smallest node reachable over ``links`` (a, b).

    Each turn hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it sees.  Chains shorten by half a turn, and links never
    outnumber those given.  Nodes without links are not returned.  After ``turns``
    turns, if given, the search ends early: ``component`` is then some node reachable,
    so equal ones still mean that nodes are connected.
    """
    with Scratch(links.sparkSession) as scratch:
        links = (
            links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a > b")
            .distinct()
        )
        before, turn = None, 0
        while turn != turns:
            turn += 1
            both = links.union(links.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("least"))
            least = least.select("a", F.least("a", "least").alias("least"))
            large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), "least")
            large = large.where("a > least").distinct()
            # Now every link points from the larger to the smaller node.
            least = large.groupBy("a").agg(F.min("least").alias("to"))
            small = large.join(least, "a").where("least > to").select(F.col("least").alias("a"), "to")
            links = scratch.table(
                least.union(small).distinct().select("a", F.col("to").alias("b")), "links"
            )
            now = links.agg(
                F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
            ).first()
            scratch.drop_before(1)
            if now == before:
                break
            before = now
        found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        # Before the end, a node can still have several links.
        found = found.union(links.select("b", "b")).groupBy("node").agg(F.min("component"))
        return materialize(found.toDF("node", "component"), "components")
