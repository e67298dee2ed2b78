"""Markers that do not hide each other: the largest places first."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.numbers import marker_radius
from geoheat.functions.sphere import AXES, distance_km, place_in_space, straight_km, with_near_cubes
from geoheat.operators.register import PLACE, rank_order
from geoheat.schemas import DEFAULT_RADIUS_SCALE
from geoheat.session import ensure_checkpoint_dir
from geoheat.sinks.files import store_step

# Circles are judged by size, largest first. A size spans this many binary digits
# of the population, so that radii within it differ by a factor of eight at most.
SIZE_BITS = 6


def visible_places(places: DataFrame, scale: float = DEFAULT_RADIUS_SCALE) -> DataFrame:
    """The places kept when going from the largest to the smallest population and
    leaving out each whose circle overlaps that of a place already kept.

    A circle's radius is sqrt(population) * ``scale`` metres. Equal populations go
    in the order of country, region, city, latitude, longitude. ``places`` has one
    row per place; only these columns and the population are returned.

    Kept circles don't overlap, so only a limited number of a given size can reach
    any spot. Each place is compared with those, and with the leading places of its
    own size around it; no place is compared with all its neighbours.
    """
    ensure_checkpoint_dir(places.sparkSession)
    digits = F.length(F.bin("population"))
    size = F.when(F.col("population") <= 0, -1).otherwise(F.floor((digits - 1) / SIZE_BITS))
    by_size = store_step(places.select(*PLACE, "population", size.cast("int").alias("size")),
                         partition_by=["size"])
    sizes = sorted((r.size for r in by_size.select("size").distinct().collect()), reverse=True)
    kept: dict[int, DataFrame] = {}
    for size in sizes:
        open_places = by_size.where(F.col("size") == size).drop("size")
        if kept:
            open_places = _without_covered(open_places, kept, scale)
        if size >= 0:
            kept[size] = _leading(open_places.checkpoint(eager=True), size, scale)
        else:  # circles without an area overlap only larger ones
            kept[size] = open_places
    found = None
    for part in kept.values():
        found = part if found is None else found.unionByName(part)
    return places.limit(0).select(*PLACE, "population") if found is None else found


def _largest_km(size: int, scale: float) -> float:
    return math.sqrt(2.0 ** (SIZE_BITS * (size + 1))) * scale / 1000


def _reach(size: int, scale: float) -> float:
    """How far apart two overlapping circles can be if none is above ``size``."""
    return min(2 * _largest_km(size, scale), 2 * 6371.0)


def _overlap(scale: float) -> Column:
    radii = (marker_radius(F.col("population"), scale)
             + marker_radius(F.col("_population"), scale)) / 1000
    return distance_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"),
                       F.col("_longitude")) < radii


def _renamed(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({c: f"_{c}" for c in (*PLACE, "population")})


def _cube(size: int, scale: float) -> Column:
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    side = 2 * _reach(size, scale)
    return F.struct(*[F.floor(at[a] / side).cast("int").alias(a) for a in AXES])


def _around(circles: DataFrame, size: int, scale: float) -> DataFrame:
    """Circles of a size, once per cube in which another one may overlap them."""
    reach = _reach(size, scale)
    return _renamed(with_near_cubes(circles, 2 * reach, reach))


def _without_covered(places: DataFrame, kept: dict[int, DataFrame], scale: float) -> DataFrame:
    """Places whose circle overlaps none of the larger ones kept so far."""
    larger = None
    for size, circles in kept.items():
        part = _around(circles, size, scale).withColumn("size", F.lit(size))
        larger = part if larger is None else larger.unionByName(part)
    looked_up = places.select("*", F.explode(F.array(*[
        F.struct(F.lit(s).alias("size"), _cube(s, scale).alias("cube")) for s in kept])).alias("_at"))
    covered = looked_up.select("*", "_at.*").join(larger, ["size", "cube"]).where(_overlap(scale))
    return places.join(covered.select(*PLACE).distinct(), list(PLACE), "left_anti")


def _leading(places: DataFrame, size: int, scale: float) -> DataFrame:
    """The visible ones among places of one size.

    All circles around places in a small enough cube overlap, so at most one of
    them stays: the leading one, if no place before it overlaps it. Where one
    does, the next round decides, after that place was kept or left out.
    """
    smallest = _largest_km(size - 1, scale)
    side = straight_km(2 * smallest) / math.sqrt(3) * (1 - 1e-9)
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    cell = [F.floor(at[a] / side).alias(f"_{a}") for a in AXES]
    kept = None
    while True:
        leaders = (places.groupBy(*cell).agg(F.min(rank_order()).alias("first"))
                   .select(*[F.col("first")[c].alias(c) for c in PLACE],
                           (-F.col("first.less")).alias("population")))
        pairs = (places.withColumn("cube", _cube(size, scale))
                 .join(_around(leaders, size, scale), "cube").where(_overlap(scale))
                 .select(*PLACE, rank_order().alias("rank"),
                         F.struct((-F.col("_population")).alias("less"),
                                  *[F.col(f"_{c}").alias(c) for c in PLACE]).alias("leader"))
                 .checkpoint(eager=True))
        # A leader is in a pair with itself; it waits if it is in one with a place before it.
        judged = (pairs.groupBy("leader").agg((F.min("rank") == F.col("leader")).alias("free"))
                  .checkpoint(eager=True))
        free = judged.where("free")
        new = free.select(*[F.col("leader")[c].alias(c) for c in PLACE],
                          (-F.col("leader.less")).alias("population"))
        kept = new if kept is None else kept.unionByName(new)
        if judged.where("not free").isEmpty():  # every place is or overlaps a leader that stays
            return kept
        gone = pairs.join(free, "leader", "left_semi").select(*PLACE).distinct()
        places = places.join(gone, list(PLACE), "left_anti").checkpoint(eager=True)
