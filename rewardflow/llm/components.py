"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has the columns ``a`` and ``b``. Two steps alternate until nothing changes
    (Kiveris et al., "Connected Components in MapReduce and Beyond"): each node points
    its larger neighbours, then itself and its smaller ones, to the smallest node near
    it. Every step is an aggregate and a join, so a node with very many links is no
    burden on one task. Components become stars around their smallest node after a
    number of rounds that grows with the logarithm of their size.

    Links of a node to itself, and null ends, count for nothing. No links: no rows.
    """
    stars = scratch.save(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(),
        "links",
    )
    before = None
    while (now := _print(stars)) != before:
        before = now
        stars = scratch.save(_point_larger(stars), "larger")
        stars = scratch.save(_point_smaller(stars), "smaller")
    roots = stars.select(F.col("to").alias("node")).distinct()
    return stars.select("node", F.col("to").alias("component")).union(roots.select("node", "node"))


def _print(stars: DataFrame) -> tuple:
    """Count and order-free hash sum of the links."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _point_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = stars.select("node", "to").union(stars.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    larger = stars.select(F.col("to").alias("node"), F.col("node").alias("neighbour"))
    return larger.join(least, "node").select(F.col("neighbour").alias("node"), F.col("least").alias("to")).distinct()


def _point_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("to").alias("least"))
    moved = stars.join(least, "node").filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least).distinct()
