"""Stored layers as they were at any time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoheat.session import ensure_checkpoint_dir

ROW = ("table_name", "family", "row_key")
# The cells of a stored row, over all layers.
FIELDS = ("pays", "ville", "city", "region", "population", "latitude", "longitude", "hauteur")


def layer_history(cells: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every stored row with the periods in which none of its cells changed.

    A period runs from valid_from (included) to valid_to (excluded, NULL for the
    last one). A cell not written yet is NULL. Writes at one moment make one
    change; a write that repeats the current value makes none.

    Each day of a row is worked out on its own, from what the days before it left
    behind, so that a row written all the time is spread over many tasks.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    writes = cells.where(F.col("qualifier").isin(*fields)).select(
        *ROW, "written_at", F.date_trunc("day", "written_at").alias("day"),
        *[F.when(F.col("qualifier") == f, F.col("value")).alias(f) for f in fields])
    days = writes.groupBy(*ROW, "day").agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), F.col("written_at"))).alias(f) for f in fields])
    earlier = Window.partitionBy(*ROW).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*ROW, "day", F.struct(*[
        F.last(f, ignorenulls=True).over(earlier).alias(f) for f in fields]).alias("before"))

    # The frame up to a moment includes all writes of that moment.
    so_far = Window.partitionBy(*ROW, "day").orderBy("written_at")
    state = F.struct(*[F.coalesce(F.last(f, ignorenulls=True).over(so_far),
                                  F.col("before")[f]).alias(f) for f in fields])
    changes = (writes.join(before, [*ROW, "day"]).withColumn("state", state)
               .withColumn("was", F.coalesce(F.lag("state").over(so_far), "before"))
               .where(~F.col("state").eqNullSafe(F.col("was")))
               .select(*ROW, "day", "written_at", "state").checkpoint(eager=True))
    later = Window.partitionBy(*ROW).orderBy("day")
    next_days = (changes.groupBy(*ROW, "day").agg(F.min("written_at").alias("first"))
                 .select(*ROW, "day", F.lead("first").over(later).alias("next_day")))
    return changes.join(next_days, [*ROW, "day"]).select(
        *ROW, F.col("written_at").alias("valid_from"),
        F.coalesce(F.lead("written_at").over(so_far), "next_day").alias("valid_to"), "state.*")
