"""Connected groups of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.session import stored


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that it can reach.

    ``links`` holds pairs (a, b) of the identifiers in ``nodes``. Each round every
    node takes over the smallest group among its neighbours, its group's own
    group, and what its group's members found, so that even a long chain folds
    up in a number of rounds that grows with the logarithm of its length.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    groups = stored(nodes.select("node", F.col("node").alias("group")))
    while True:
        # The smallest group next to each node, offered to the node and to its whole group.
        offers = (both.join(groups.select(F.col("node").alias("b"), F.col("group").alias("near")), "b")
                  .groupBy("a").agg(F.min("near").alias("near"))
                  .join(groups.withColumnRenamed("node", "a"), "a").where("near < group"))
        hooks = stored(offers.groupBy(F.col("group").alias("node")).agg(F.min("near").alias("group")))
        if hooks.isEmpty():
            return groups
        hooks = _shortcut(hooks).select(F.col("node").alias("root"), F.col("group").alias("near"))
        groups = stored(groups.join(hooks, groups["group"] == hooks["root"], "left")
                        .select("node", F.coalesce("near", "group").alias("group")))


def _shortcut(groups: DataFrame) -> DataFrame:
    """Follow each node's group to its own group until no group has another."""
    while True:
        above = groups.where("node != group").select(
            F.col("node").alias("_at"), F.col("group").alias("_above"))
        moved = stored(groups.join(above, groups["group"] == above["_at"], "left")
                       .select("node", F.coalesce("_above", "group").alias("group"),
                               F.col("_at").isNotNull().alias("moved")))
        groups = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return groups
