"""Connected components of an undirected graph of integer nodes, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.llm.shared import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` (a, b) names; component is the smallest node reachable.

    Each round links all larger neighbours of a node to its smallest
    neighbour, then all smaller ones, until the links no longer change: every
    node then points at its component's smallest node. Rounds grow with the
    logarithm of the longest path, no neighbour list is ever gathered, and
    only a count and a checksum of the links reach the driver.
    """
    links = keep(_oriented(edges), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _oriented(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        links = keep(_oriented(small), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    own = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
