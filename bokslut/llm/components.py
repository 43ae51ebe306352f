"""Connected components of a table of links, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bokslut.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for each node of ``links`` (a, b).

    Each round hangs the larger neighbours of every node, then the others,
    under its smallest neighbour; trees flatten in about log(nodes) rounds. A
    node's neighbours are only ever reduced to their smallest, which partial
    sums do before the shuffle. Rounds are checkpointed to the shared folder.
    """
    work_root(links.sparkSession)

    def hung(edges: DataFrame, both_ways: bool) -> DataFrame:
        if both_ways:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        known = edges.join(least, "a")
        moved = known.where("b > a" if both_ways else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not both_ways:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    def larger_first(edges: DataFrame) -> DataFrame:
        return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = larger_first(links.select("a", "b")).checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = hung(larger_first(hung(edges, True)), False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
