"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gainsledger.sources.store import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Each linked node (`node`) with the smallest node it is connected to (`component`).

    `links` has the columns a and b. Each round joins every node's neighbours
    to the smallest of them, first the larger neighbours, then the smaller
    ones, until every component is a star around its smallest node. The number
    of rounds grows with the logarithm of the longest chain. A round's links
    are checkpointed, so that a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(smallest, "a")
        small = joined.select("a", "m").union(joined.where("b <> m").select("b", "m"))
        edges = small.toDF("a", "b").distinct().checkpoint()
