"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to the smallest of them and itself."""
    low = F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    around = links.union(links.select("v", "u")) if larger else links.select(low[1].alias("u"), low[0].alias("v"))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("least"))
    joined = around.join(least, "u")
    if larger:
        found = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        found = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", "least"))
    return found.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link.

    ``links`` has two columns of long node numbers; direction, repeats and
    loops don't matter. Neighbours are linked to the smallest one in turn,
    until every component is a star: that takes a number of rounds that
    grows with the logarithm of the graph, and no task ever holds a node's
    neighbours at once.
    """
    u, v = links.columns
    links = stored(links.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u != v").distinct(), "links")
    seen = None
    while True:
        links = stored(_stars(_stars(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
        seen = now
