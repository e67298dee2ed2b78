"""Contour lines of a grid of heights."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.schemas import Zoom

# Heights at which lines are drawn, in metres.
LEVELS = tuple(range(0, 9000, 500))
CONTOUR_SCHEMA = ("level int, cell_row int, cell_col int, side string, latitude double, "
                  "longitude double, line bigint, closed boolean, position bigint")


def height_contours(cells: DataFrame, zoom: Zoom, levels: Sequence[int] = LEVELS) -> DataFrame:
    """The points of every contour line, in the order in which they are drawn.

    ``cells`` holds a grid's cells with their centres and heights; its first and
    last columns are neighbours. Lines run through the squares between four
    neighbouring centres, with higher ground on their left, and end where a
    height is missing. Each point lies on the side between two centres and is
    named by the southern or western one.

    Squares are cut by joins. The pieces of one level, at most two per cell of the
    grid whatever the number of measurements, are then linked up in one task.
    """
    pieces = _pieces(_squares(cells.where(F.col("height").isNotNull()), zoom), levels)
    return pieces.groupBy("level").applyInPandas(_linked, CONTOUR_SCHEMA)


def _squares(nodes: DataFrame, zoom: Zoom) -> DataFrame:
    """Four neighbouring nodes each: south-west, south-east, north-east, north-west."""
    node = nodes.select("cell_row", "cell_col", F.struct(
        "cell_row", "cell_col", "latitude", "longitude", "height").alias("node"))
    squares = node.withColumnRenamed("node", "corner0")
    for i, (up, right) in enumerate(((0, 1), (1, 1), (1, 0)), start=1):
        moved = node.select((F.col("cell_row") - up).alias("cell_row"),
                            F.pmod(F.col("cell_col") - right, F.lit(zoom.n_cols)).alias("cell_col"),
                            F.col("node").alias(f"corner{i}"))
        squares = squares.join(moved, ["cell_row", "cell_col"])
    return squares.select(
        *[f"corner{i}" for i in range(4)], F.lit(zoom.lat_step).alias("lat_step"),
        F.lit(zoom.lon_step).alias("lon_step"))


def _point(a: Column, b: Column, side: str) -> Column:
    """Where a side from node ``a`` north or east to node ``b`` is at the level."""
    part = (F.col("level") - a["height"]) / (b["height"] - a["height"])
    north = part * F.col("lat_step") if side == "north" else F.lit(0.0)
    east = part * F.col("lon_step") if side == "east" else F.lit(0.0)
    lon = a["longitude"] + east
    return F.struct(a["cell_row"].alias("cell_row"), a["cell_col"].alias("cell_col"),
                    F.lit(side).alias("side"), (a["latitude"] + north).alias("latitude"),
                    F.when(lon >= 180, lon - 360).otherwise(lon).alias("longitude"))


def _pieces(squares: DataFrame, levels: Sequence[int]) -> DataFrame:
    """One row per level and piece of line through a square, from point to point.

    Going around a square against the clock, a line leaves it where the ground
    falls below the level and enters where it rises, so that higher ground is on
    the left. With two of each, the mean height tells which corners are cut off.
    """
    corners = [F.col(f"corner{i}") for i in range(4)]
    heights = [c["height"] for c in corners]
    cut = squares.withColumn("level", F.explode(F.array(*[F.lit(x) for x in levels]))).where(
        (F.least(*heights) < F.col("level")) & (F.greatest(*heights) >= F.col("level")))
    sides = [(0, 1, "east"), (1, 2, "north"), (3, 2, "east"), (0, 3, "north")]
    points = [_point(corners[a], corners[b], side) for a, b, side in sides]
    above = [h >= F.col("level") for h in heights]
    rises = [F.when(~above[i] & above[(i + 1) % 4], points[i]) for i in range(4)]
    high_middle = sum(heights) / 4 >= F.col("level")
    found = []
    for i in range(4):
        ahead = F.coalesce(*[rises[(i + k) % 4] for k in (1, 2, 3)])
        behind = F.coalesce(*[rises[(i - k) % 4] for k in (1, 2, 3)])
        found.append(F.when(above[i] & ~above[(i + 1) % 4], F.struct(
            points[i].alias("start"), F.when(high_middle, ahead).otherwise(behind).alias("end"))))
    return cut.select("level", F.explode(F.array(*found)).alias("piece")).where(
        "piece is not null").select("level", *[
            F.col(f"piece.{end}")[c].alias(f"{end}_{c}") for end in ("start", "end")
            for c in ("cell_row", "cell_col", "side", "latitude", "longitude")])


def _linked(pieces: pd.DataFrame) -> pd.DataFrame:
    """The points of one level's pieces, line by line."""
    columns = ["cell_row", "cell_col", "side", "latitude", "longitude"]
    starts, ends = ([*pieces[[f"{end}_{c}" for c in columns]].itertuples(index=False, name=None)]
                    for end in ("start", "end"))
    place = {p[:3]: p for p in starts + ends}
    after = {a[:3]: b[:3] for a, b in zip(starts, ends)}
    level, rows = int(pieces["level"].iloc[0]), []
    first_points = sorted(after.keys() - set(after.values()))
    # What no open line reaches belongs to closed ones, which start at their smallest point.
    for closed, candidates in ((False, first_points), (True, sorted(after))):
        for first in candidates:
            if first not in after:
                continue
            line, point, position = level << 40 | first[0] << 21 | first[1] << 1 | (first[2] == "east"), first, 1
            while point is not None:
                following = after.pop(point, None)
                rows.append((level, *place[point], line, closed, position))
                position += 1
                point = None if following == first else following
    return pd.DataFrame(rows, columns=["level", *columns, "line", "closed", "position"])
