"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.sources.workspace import cut_lineage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38)"))).first())


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Every node's neighbours (all, or only smaller ones) tied to the smallest of them instead."""
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.union(near.select("other", "node"))
    smallest = near.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    tied = near.join(smallest, "node")
    if both_ways:
        return tied.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    moved = tied.where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the root is the smallest node that links lead to.

    ``links`` holds pairs of nodes, ``high`` and ``low``, with high > low.
    Each round ties the larger neighbours of every node to its smallest one
    and then does the same with the smaller neighbours, until nothing changes.
    That takes a number of rounds that grows with the logarithm of a
    component's size, and no round has more links than the first.
    """
    links = cut_lineage(links.select("high", "low").distinct())
    state = _state(links)
    while state[0]:
        links = cut_lineage(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
