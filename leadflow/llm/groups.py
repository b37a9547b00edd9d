"""Group the ends of links, however long the chains between them are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import stored


def group_links(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` of all ends of ``links`` (``a``, ``b``): the smallest id that they are linked with.

    Each step first links every larger neighbour of an id to its smallest one, then every smaller neighbour
    and the id itself. Links are only replaced by links with smaller ends, so a hub never gets more than one
    for each member, and even long chains take few steps. It ends when a step changes nothing.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(ordered, "groups"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a > b").distinct(), "groups")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
