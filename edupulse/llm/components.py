"""Connected components of a graph of links, by alternating star contractions.

The large-star step links every node's larger neighbours to the smallest node it
sees, the small-star step does so for its smaller ones. The number of rounds
grows with the logarithm of the longest chain. Hubs are reduced before the
shuffle, and links stay distributed all the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.llm.shared import stage


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (u, v) with u > v."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    large = (both.join(least, "u").where("v > u")
             .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
    large = large.union(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node."""
    edges = stage(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, edges = now, stage(_stars(edges), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
