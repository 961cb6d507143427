"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.catalog import save



def _toward_minimum(edges: DataFrame) -> DataFrame:
    """Link the neighbours v of every u, and u itself, to the least of them all."""
    least = edges.groupBy(F.col("u").alias("w")).agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return edges.join(least, F.col("u") == F.col("w"))


def connected_components(links: DataFrame) -> DataFrame:
    """The least member of the component of each node that ``links`` (u, v) touch.

    Returns (node, component). Each round moves every link toward the least
    node in reach, so the number of rounds grows with the logarithm of the
    longest path. Rounds are saved to the shared folder; the driver only
    compares a count and a checksum.
    """
    edges = save(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        checksum = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if checksum == before:
            break
        before = checksum
        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _toward_minimum(both_ways).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        smaller = _toward_minimum(larger.where("u <> v").distinct())
        moved = smaller.select(F.col("v").alias("u"), F.col("least").alias("v"))
        moved = moved.unionByName(smaller.select("u", F.col("least").alias("v")))
        edges = save(moved.where("u <> v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots).distinct()
