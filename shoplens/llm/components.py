"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    both = links.union(links.select("b", "a"))
    centre = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    centre = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(centre, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(centre.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows (node, component), named by the component's smallest node.

    ``links`` has two long columns a and b; their order, repeated links and links of a node to itself don't matter, and
    rows with a null are left out. Large and small stars alternate until nothing moves, which takes a number of passes
    that grows with the logarithm of the number of nodes.
    """
    apart = links.where("a <> b")
    links = stored(apart.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = stored(_small_star(_large_star(links)))
