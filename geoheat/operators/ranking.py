"""Top-K, sorting by text, and gap-free row numbers at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.session import ensure_checkpoint_dir

DEFAULT_K = 10


def top_k_cities(cities: DataFrame, k: int = DEFAULT_K, ties: str = "collapse",
                 bound_from: DataFrame | None = None) -> DataFrame:
    """The K largest populations with a display name, in ascending order.

    ``ties='collapse'`` keeps one row per distinct population, named by the
    greatest display name among its rows (NULL only when all are NULL).
    ``ties='rows'`` keeps K rows ordered by population, then display name,
    both descending, NULL names last. Both plans end in a bounded top-K
    (``TakeOrderedAndProject``).

    Collapsing ties aggregates per population before the top-K, which would
    shuffle every distinct population. ``bound_from`` holds typed rows of
    any subset of the input, such as one file: its K-th largest distinct
    population can only be lower than the whole input's, so rows below it
    are dropped before the shuffle and the result stays exact. With fewer
    than K distinct values in the subset, nothing is dropped.
    """
    populated = cities.where(F.col("population").isNotNull())
    if ties == "collapse":
        if bound_from is not None:
            bound = population_floor(bound_from, k).scalar()
            populated = populated.where(bound.isNull() | (F.col("population") >= bound))
        ranked = (populated.groupBy("population")
                  .agg(F.max("accent_city").alias("accent_city"))
                  .orderBy(F.col("population").desc()).limit(k))
    elif ties == "rows":
        ranked = (populated.select("population", "accent_city")
                  .orderBy(F.col("population").desc(), F.col("accent_city").desc_nulls_last())
                  .limit(k))
    else:
        raise ValueError("ties must be 'collapse' or 'rows'")
    return ranked.orderBy("population", F.col("accent_city").asc_nulls_first())


def population_floor(cities: DataFrame, k: int) -> DataFrame:
    """One row: the K-th largest distinct population, or NULL when there are
    fewer than K distinct populations."""
    top = (cities.where(F.col("population").isNotNull()).select("population").distinct()
           .orderBy(F.col("population").desc()).limit(k))
    return top.agg(F.when(F.count(F.lit(1)) >= k, F.min("population")).alias("floor"))


def sort_by_key_text(df: DataFrame, key: str, as_text: bool = True) -> DataFrame:
    """Total order on the key's decimal text (so 100 sorts before 20), or on
    its value when ``as_text`` is False."""
    order = F.col(key).cast("string") if as_text else F.col(key)
    return df.orderBy(order)


def key_text_positions(keys: DataFrame, key: str = "bucket") -> DataFrame:
    """0-based rank of each key's decimal text in binary string order.

    Meant for small key sets such as histogram buckets, whose number is
    bounded by 19 digits times the fragment count; a window without a
    partition runs in one task.
    """
    w = Window.orderBy(F.col(key).cast("string"))
    return keys.select(key, (F.row_number().over(w) - 1).cast("int").alias("position"))


# Per-(partition, group) offsets are broadcast below this many rows.
OFFSET_BROADCAST_ROWS = 100_000


def number_rows(df: DataFrame, order: Sequence[Column | str], ordinal: str = "ordinal",
                partition_by: Sequence[str] = (), max_groups: int | None = None) -> DataFrame:
    """Add a gap-free 0-based ``ordinal`` in the given total order, restarting
    at 0 in each group of ``partition_by``.

    No row goes through a single task: rows are range-partitioned on
    (groups, order) and sorted within each partition; each row takes its
    position in its partition, and an offset per (partition, group) makes
    the numbers global. The offsets table has at most one row per partition
    plus one per group, and is broadcast only below
    ``OFFSET_BROADCAST_ROWS`` rows: a caller that knows its groups are few
    passes ``max_groups`` and the bound needs no counting job. The ranged
    rows are checkpointed first
    so every use sees the same sampled range bounds. An empty order and no
    groups numbers a stored table in its scan order.

    The order should be total, as keys of a layer are: rows with equal
    order values share one range partition.
    """
    groups = list(partition_by)
    cols = [F.col(c) for c in groups] + [F.col(c) if isinstance(c, str) else c for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    if cols:
        df = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    # Both uses below must see the same partitions and positions.
    ranged = (df.withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = ranged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_size"),
                                                  F.min("_local").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    # Offsets take their own column names, so the join below is not a self-join.
    keys = ["_part", *groups]
    renamed = {k: f"_o{i}" for i, k in enumerate(keys)}
    offsets = sizes.select(*[F.col(k).alias(renamed[k]) for k in keys], "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    if not groups:
        small = True
    elif max_groups is not None:
        small = ranged.rdd.getNumPartitions() + max_groups <= OFFSET_BROADCAST_ROWS
    else:
        small = offsets.count() <= OFFSET_BROADCAST_ROWS
    offsets = F.broadcast(offsets) if small else offsets.hint("merge")
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = ranged.join(offsets, cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint").alias(ordinal))


def row_keys(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``ordinal`` and ``row_key`` = 'ROW' + ordinal, gap-free from ROW0."""
    numbered = number_rows(df, order)
    return numbered.withColumn("row_key", F.concat(F.lit("ROW"), F.col("ordinal").cast("string")))


def thin_layer(df: DataFrame, order: Sequence[Column | str], every: int = 2) -> DataFrame:
    """Keep positions 0, every, 2 * every, ... of the given order."""
    if every < 1:
        raise ValueError("every must be at least 1")
    if every == 1:
        return df
    columns = df.columns
    return (number_rows(df, order, "_ordinal").where(F.col("_ordinal") % every == 0)
            .select(*columns))
