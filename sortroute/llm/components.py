"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroute.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``; repeats, loops and either
    direction are fine. The smallest nodes themselves and nodes without links are left out.
    Each round hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones, until all links form stars; the number of rounds
    grows with the logarithm of the longest chain. Each round is stored.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = stored(ends, "links"), None
    while seen != (now := _digest(links)):
        seen = now
        links = stored(_hang_smaller(_hang_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links from each larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return (
        links.join(least, F.col("b") == F.col("node"))
        .select("a", F.least("b", "least").alias("b"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links from each smaller neighbour of a node, and from the node, to the smallest neighbour."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()
