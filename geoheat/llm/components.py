"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.llm.tables import stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("sum(cast(a as decimal(38, 0)))")).first())


def components(links: DataFrame) -> DataFrame:
    """Each linked node (long) with the smallest node it can reach.

    ``links`` has columns a and b; direction, repeats and self-links don't matter.
    Nodes without a link to another one, and the smallest node of each component, are
    left out. Every round moves all
    neighbours of a node to the smallest one among them, first the larger
    neighbours and then the smaller ones, until only stars are left. The number
    of rounds grows with the logarithm of the largest component.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        up = (both.join(least, "a").where("b > a")
              .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(down.union(least).distinct())
        now = _digest(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
