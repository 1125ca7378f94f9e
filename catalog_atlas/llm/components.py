"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger neighbours to
its smallest one, then its smaller neighbours. Each step is an aggregate and a join, so
a node with very many neighbours is reduced before the shuffle and split after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node among it and its neighbours."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    seen = both if larger else both.where(F.col("v") < F.col("u"))
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = seen.where(F.col("v") > F.col("u")) if larger else seen
    out = moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        out = out.union(least.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: each linked node with the smallest node it can reach."""
    links = checkpointed(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col(a) != F.col(b)))
    state = None
    while True:
        links = checkpointed(_relink(checkpointed(_relink(links, larger=True)), larger=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
