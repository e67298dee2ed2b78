"""The nearest larger place of every place.

The globe is cut into cubes, and these into smaller ones. Each cube knows the box
around its places and the largest of them. For a place that is a search from the
whole globe down: a cube's largest place bounds how far the nearest larger one can
be, and cubes whose box lies further away are given up. So no place is ever compared
with all larger ones.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoheat.functions.sphere import AXES, EARTH_KM, distance_km, place_in_space
from geoheat.operators.register import PLACE
from geoheat.session import ensure_checkpoint_dir

# Cubes are cut in four along each side. The last ones are 12 m wide; within them
# every spot is looked at.
DEEPEST = 10
# Straight distances (km) that differ by less are settled by the exact distance.
SLACK_KM = 1e-6
NAME = ("country", "region", "city")


def nearest_larger(places: DataFrame) -> DataFrame:
    """Each place with the nearest one of strictly larger population, and the distance.

    ``places`` has one row per place, with its population. Of several equally near
    places the first by name and position counts. Places of the largest population
    get NULLs.
    """
    ensure_checkpoint_dir(places.sparkSession)
    places = places.select(*PLACE, "population").checkpoint(eager=True)
    spots = _spots(places).checkpoint(eager=True)
    asked = ("latitude", "longitude", "population")
    near = _near_spots(places.select(*asked).distinct(), spots)
    # The larger places of a spot, of which the first by name was listed last.
    larger = F.element_at(F.filter("firsts", lambda p: p["population"] > F.col("population")), -1)
    found = (near.join(spots.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                                    "firsts"), ["_lat", "_lon"])
             .withColumn("_place", larger)
             .groupBy(*asked).agg(F.min(F.struct(
                 distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
                 .alias("distance_km"), *[F.col("_place.name")[c].alias(c) for c in NAME],
                 F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
                 F.col("_place.population").alias("population"))).alias("_nearest")))
    return places.join(found, list(asked), "left").select(
        *PLACE, "population", *[F.col("_nearest")[c].alias(f"larger_{c}") for c in (*PLACE, "population")],
        "_nearest.distance_km")


def _spots(places: DataFrame) -> DataFrame:
    """One row per position, with its largest population and ``firsts``: from the
    largest down, each place that comes before all larger ones by name."""
    names = places.groupBy("latitude", "longitude", "population").agg(
        F.min(F.struct(*NAME)).alias("name"))
    larger = (W.partitionBy("latitude", "longitude").orderBy(F.desc("population"))
              .rowsBetween(W.unboundedPreceding, -1))
    first = F.min("name").over(larger)
    firsts = F.sort_array(F.collect_list(F.struct("population", "name")), asc=False)
    return (names.withColumn("_before", first).where("_before is null or name < _before")
            .groupBy("latitude", "longitude").agg(firsts.alias("firsts"))
            .withColumn("top", F.col("firsts")[0]["population"]))


def _cube(depth: int) -> Column:
    """The cube of a depth that holds a row's latitude and longitude, as one number."""
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    x, y, z = (F.floor((at[a] / EARTH_KM + 1) * (4 ** depth / 2)).cast("long") for a in AXES)
    return F.shiftleft(x, 42) + F.shiftleft(y, 21) + z


def _parts(spots: DataFrame, depth: int) -> DataFrame:
    """Each cube of the depth above with its parts: box, largest place and, if all
    of a part lies at one position, that position."""
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    part = [_cube(depth).alias("part")] if depth <= DEEPEST else ["latitude", "longitude"]
    position = F.struct("latitude", "longitude")
    parts = spots.groupBy("cube", *part).agg(
        *[F.min(at[a]).alias(f"{a}_min") for a in AXES], *[F.max(at[a]).alias(f"{a}_max") for a in AXES],
        F.max(F.struct("top", *[at[a].alias(a) for a in AXES])).alias("largest"),
        F.when(F.min(position) == F.max(position), F.min(position)).alias("spot"))
    if depth > DEEPEST:
        parts = parts.withColumn("part", F.lit(0).cast("long"))
    return parts.groupBy("cube").agg(F.collect_list(F.struct(
        "part", "spot", "largest", *[f"{a}_{end}" for a in AXES for end in ("min", "max")])).alias("parts"))


def _straight(gaps: list[Column]) -> Column:
    return F.sqrt(functools.reduce(Column.__add__, [g * g for g in gaps]))


def _near_spots(places: DataFrame, spots: DataFrame) -> DataFrame:
    """Positions (_lat, _lon) that may hold the nearest larger place of each row.

    ``places`` has different rows of latitude, longitude and population.
    """
    asked, root = places.columns, F.lit(0).cast("long")
    spots = spots.select("latitude", "longitude", "top").withColumn("cube", root)
    left = places.withColumn("cube", root).withColumn("reach", F.lit(float("inf")))
    at = place_in_space(F.col("latitude"), F.col("longitude"))

    def judged(part: Column) -> Column:
        outside = [F.greatest(part[f"{a}_min"] - F.col(f"_{a}"), F.col(f"_{a}") - part[f"{a}_max"],
                              F.lit(0.0)) for a in AXES]
        return F.struct(
            part["part"].alias("cube"), part["spot"].alias("spot"), _straight(outside).alias("least"),
            _straight([part["largest"][a] - F.col(f"_{a}") for a in AXES]).alias("most"))

    found = None
    for depth in range(1, DEEPEST + 2):
        larger = F.filter("parts", lambda p: p["largest"]["top"] > F.col("population"))
        parts = _parts(spots, depth)
        if depth == 1:  # the whole globe is one row of at most 64 parts
            parts = F.broadcast(parts)
        options = (left.join(parts, "cube")
                   .select(*asked, "reach", "parts", *[at[a].alias(f"_{a}") for a in AXES])
                   .select(*asked, "reach", F.transform(larger, judged).alias("parts"))
                   .withColumn("reach", F.least("reach", F.array_min(F.transform("parts", lambda p: p["most"]))))
                   .withColumn("parts", F.filter("parts", lambda p: p["least"] <= F.col("reach") + SLACK_KM))
                   .groupBy(*asked).agg(F.min("reach").alias("reach"),
                                        F.flatten(F.collect_list("parts")).alias("parts"))
                   .select(*asked, "reach", F.explode("parts").alias("p"))
                   .where(F.col("p.least") <= F.col("reach") + SLACK_KM)
                   .select(*asked, "reach", "p.cube", "p.spot").checkpoint(eager=True))
        settled = options.where("spot is not null").select(
            *asked, F.col("spot.latitude").alias("_lat"), F.col("spot.longitude").alias("_lon"))
        found = settled if found is None else found.unionByName(settled)
        left = options.where("spot is null").drop("spot")
        if depth > DEEPEST or left.isEmpty():
            return found
        spots = (spots.withColumn("cube", _cube(depth))
                 .join(left.select("cube").distinct(), "cube", "left_semi").checkpoint(eager=True))
