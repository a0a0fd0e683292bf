"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import staged


def _toward_least(links: DataFrame) -> DataFrame:
    """Links with ``a`` > ``b``, once each."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the least node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _toward_least(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _toward_least(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node reachable from it as ``component``, for every node with a link.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and loops
    don't matter. A node with many links is only ever met as one side's join key
    with a single partner row, so its links can be split across tasks.
    """
    links = staged(_toward_least(links), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
        links = staged(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
