"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import lookup, store


def _attach_least(links: DataFrame) -> DataFrame:
    """Add to each link ``(a, b)`` the least of a and all b linked to it."""
    least = store(links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links")), "least-neighbours")
    return lookup(links, least, "a", "links", ["b"]).withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``, the component being its smallest node.

    Each step points neighbours at the least node around them, so that paths
    shrink until every component is a star. Every step is written to the
    checkpoint folder. A node with very many links is dealt over all tasks.
    Nodes must not be null; loops and repeated links do no harm.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _attach_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = store(large.where("a <> b").distinct(), "large-star")
        small = _attach_least(large)
        moved = small.select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = small.select("a", F.col("least").alias("b"))
        edges = store(moved.unionByName(kept).where("a <> b").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
