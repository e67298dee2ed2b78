"""Heights of places, and grids of heights without holes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.sphere import distance_km, with_cube, with_near_cubes
from geoheat.operators.register import PLACE
from geoheat.session import stored

# Height that an elevation sensor writes where it measured nothing.
FILL_HEIGHT = -32768
# How far to look for the nearest elevation point, in km: places that find one
# nearby never look at the many points further away. Each step shuffles all points.
SEARCH_KM = (1.0, 10.0)


def measured(points: DataFrame) -> DataFrame:
    """Points without those that hold the sensor's fill value."""
    return points.where(F.col("height") != FILL_HEIGHT)


def nearest_heights(places: DataFrame, points: DataFrame,
                    search_km: Sequence[float] = SEARCH_KM) -> DataFrame:
    """Each place with the height of its nearest point and the distance to it.

    Places without a point within the last of ``search_km`` are left out. Of
    several points equally near the lowest counts. ``places`` has one row per
    place; its other columns are kept.
    """
    at, key = ["latitude", "longitude"], F.xxhash64("cube").alias("key")
    points = stored(points.groupBy(*at).agg(F.min("height").alias("height")))
    # Positions with no point anywhere near are left out first. The globe has room for
    # some 600,000 cubes of 40 km, so these can be broadcast however many points there are.
    furthest = max(search_km)
    measured_cubes = with_cube(points, 4 * furthest).select("cube").distinct()
    left = stored(with_near_cubes(places.select(*at), 4 * furthest, furthest)
                  .join(F.broadcast(measured_cubes), "cube", "left_semi").select(*at).distinct())
    found = None
    for reach in search_km:
        near = with_near_cubes(left, 2 * reach, reach).select(*at, key)
        known = with_cube(points, 2 * reach).select(
            F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "height", key)
        # Spark doesn't see how many cubes a position touches, and might broadcast them all.
        nearest = stored(near.hint("merge").join(known, "key")
                         .withColumn("distance_km", distance_km(
                             F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")))
                         .where(F.col("distance_km") <= reach)
                         .groupBy(*at).agg(F.min(F.struct("distance_km", "height")).alias("_nearest"))
                         .select(*at, "_nearest.height", "_nearest.distance_km"))
        found = nearest if found is None else found.unionByName(nearest)
        left = left.join(nearest, at, "left_anti")
    return places.join(found, at)


def filled_grid(cells: DataFrame, pyramid: DataFrame, zooms: Sequence) -> DataFrame:
    """The finest grid with every hole filled from the finest zoom that has data there.

    ``cells`` holds every cell of the finest zoom (cell_row, cell_col), and
    ``pyramid`` the measured cells of all zooms with their height_mean. Adds
    height and source_zoom, NULL where no zoom measured anything.
    """
    zooms = sorted(zooms, key=lambda z: (z.lat_step, z.lon_step))
    fine, heights = zooms[0], []
    for z in zooms:
        down, right = round(z.lat_step / fine.lat_step), round(z.lon_step / fine.lon_step)
        means = pyramid.where(F.col("zoom") == z.zoom).select(
            F.col("cell_row").alias("_row"), F.col("cell_col").alias("_col"),
            F.struct(F.col("height_mean").alias("height"),
                     F.lit(z.zoom).cast("int").alias("source_zoom")).alias(f"_zoom{z.zoom}"))
        cells = cells.join(means, (F.floor(F.col("cell_row") / down) == F.col("_row"))
                           & (F.floor(F.col("cell_col") / right) == F.col("_col")),
                           "left").drop("_row", "_col")
        heights.append(f"_zoom{z.zoom}")
    return cells.withColumn("_best", F.coalesce(*heights)).select(
        *[c for c in cells.columns if c not in heights], "_best.height", "_best.source_zoom")
