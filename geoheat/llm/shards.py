"""Uniform shuffle of a table into shards of exact size.

How many rows each partition sends to each shard is drawn first, as a matrix
from the multivariate hypergeometric distribution: the counts a uniform shuffle
would give. Each partition permutes its rows and deals them out by its row of
the matrix, and each shard permutes what it receives.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoheat.llm.tables import stored
from geoheat.sources.tables import read_table

SHARDS = 8
SEED = 11
# Mean number of rows that one task puts in order within a shard.
SLICE_ROWS = 20_000


def communication_matrix(sizes: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard.

    Row sums are ``sizes``; column sums differ by one at most.
    """
    random = np.random.default_rng(seed)
    total = sum(sizes)
    room = np.array([total // shards + (k < total % shards) for k in range(shards)], np.int64)
    matrix = []
    for size in sizes:
        row, left, among = [], size, int(room.sum())
        for free in room.tolist():
            among -= free
            row.append(_draw(random, free, among, left))
            left -= row[-1]
        matrix.append(row)
        room -= row
    return matrix


def _draw(random: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` items drawn from ``good + bad`` are good ones."""
    if good + bad < 1_000_000_000:
        return int(random.hypergeometric(good, bad, n)) if n else 0
    # numpy draws from at most 10^9 items. Beyond that, each count's chance follows from
    # the one before it; those left out are too unlikely for a double to hold.
    share = good / (good + bad)
    spread = (n * share * (1 - share) * (good + bad - n) / (good + bad - 1)) ** 0.5
    middle, reach = round(n * share), round(12 * spread) + 60
    counts = np.arange(max(0, n - bad, middle - reach), min(good, n, middle + reach) + 1, dtype=float)
    steps = (np.log(good - counts[:-1]) + np.log(n - counts[:-1])
             - np.log(counts[1:]) - np.log(bad - n + counts[1:]))
    chance = np.append(0, np.cumsum(steps))
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(counts[chance.searchsorted(random.random() * chance[-1], "right")])


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED,
                        slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    Every order of the rows is equally likely and shard sizes differ by one at
    most. Repeated rows and NULLs are dealt out like any others; an empty table
    gives an empty one. Columns named shard or slot are replaced. Carry keys
    rather than long texts, since each row moves twice.
    """
    spark, own = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    row = F.struct(*own).alias("row") if own else F.struct(F.lit(0)).alias("row")
    # Random numbers change when a lost task runs again, so they are drawn once and kept.
    dealt = stored(rows.select(row, F.spark_partition_id().alias("source"),
                               F.rand(seed).alias("first"), F.rand(seed + 1).alias("second")))
    sizes = dealt.groupBy("source").count().orderBy("source").collect()
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    # One row for each partition and shard: the places, in the partition's own order, it gets.
    bounds = [(r["source"], shard, sum(counts[:shard]), sum(counts[:shard + 1]))
              for r, counts in zip(sizes, matrix) for shard in range(shards) if counts[shard]]
    bounds = spark.createDataFrame(bounds, "source int, shard int, low long, high long")
    ends = bounds.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("high", "shard"))).alias("ends"))
    place = F.row_number().over(W.partitionBy("source").orderBy("first", "second"))
    sent = (dealt.withColumn("place", place).join(F.broadcast(ends), "source")
            .withColumn("shard", F.expr("filter(ends, e -> place <= e.high)[0].shard")))
    # A shard is put in order slice by slice; a slice starts where those before it end.
    slices = max(1, sum(r["count"] for r in sizes) // shards // slice_rows)
    sent = stored(sent.select("row", "shard", "second", "first",
                              F.floor(F.col("second") * slices).alias("slice")))
    starts = sent.groupBy("shard", "slice").count().withColumn(
        "start", F.sum("count").over(W.partitionBy("shard").orderBy("slice")) - F.col("count"))
    within = F.row_number().over(W.partitionBy("shard", "slice").orderBy("second", "first")) - 1
    out = sent.withColumn("within", within).join(
        F.broadcast(starts.drop("count")), ["shard", "slice"])
    return out.select(*[F.col("row")[c].alias(c) for c in own], "shard",
                      (F.col("start") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot after a uniform shuffle into eight shards."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
