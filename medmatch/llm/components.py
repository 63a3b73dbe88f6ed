"""Connected components of a link table, by large-star and small-star steps.

Each step is a partial aggregate and a join on the node, so no node's
neighbours are gathered in one place. Steps are stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link every larger (or not larger) neighbour of a node to the node's smallest neighbour, itself included."""
    if large:
        sides = links.union(links.select("b", "a")).toDF("u", "v")
    else:
        sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = sides.join(least, "u")
    if large:
        moved = joined.where("v > u").select("v", "m")
    else:
        moved = joined.select("v", "m").union(least.select("u", "m"))
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links (a, b).

    Nodes without links are not returned. The number of steps grows with the
    logarithm of the longest chain; it ends when a step changes nothing.
    """
    now = cut_lineage(links.select("a", "b").where("a != b").distinct())
    mark = None
    while True:
        now = cut_lineage(_star(_star(now, large=True), large=False))
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b"), F.col("b")).distinct())
