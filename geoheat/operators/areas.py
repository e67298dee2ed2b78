"""Urban areas: places joined into groups by short distances."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.sphere import AXES, distance_km, place_in_space, straight_km
from geoheat.operators.graph import connected_groups
from geoheat.operators.register import PLACE, rank_order
from geoheat.session import ensure_checkpoint_dir

LINK_KM = 25.0
# Cubes are cut into this many parts a side, until at this depth their points are compared.
SPLIT = 4
DEEPEST = 10


def urban_areas(places: DataFrame, link_km: float = LINK_KM) -> DataFrame:
    """One row per area: its main place, number of places and total population.

    Places at most ``link_km`` apart belong together, and so do all places of a
    chain of such links. ``places`` has one row per place, with its population.

    All places in one cube of a suitable size are linked to each other, so areas
    are groups of cubes. The globe has only so many of them: links, groups and
    their totals never grow with the square of the places in a crowded spot.
    """
    ensure_checkpoint_dir(places.sparkSession)
    side = straight_km(link_km) / math.sqrt(3) * (1 - 1e-9)
    cells = places.withColumn("node", _node(_cube(side))).groupBy("node").agg(
        F.min(rank_order()).alias("main"), F.count("*").alias("n_places"),
        F.sum("population").alias("population")).checkpoint(eager=True)
    groups = connected_groups(cells, _linked_cubes(places, link_km, side))
    return cells.join(groups, "node").groupBy("group").agg(
        F.min("main").alias("main"), F.sum("n_places").alias("n_places"),
        F.sum("population").alias("population")).select(
            *[F.col("main")[c].alias(c) for c in PLACE], "n_places", "population")


def _cube(side: float) -> Column:
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    return F.struct(*[F.floor(at[a] / side).alias(a) for a in AXES])


def _node(cube: Column) -> Column:
    """A cube as one number; cubes of 10 m and more fit."""
    x, y, z = (cube[a] + (1 << 20) for a in AXES)
    return F.shiftleft(x, 42) + F.shiftleft(y, 21) + z


def _linked_cubes(places: DataFrame, link_km: float, side: float) -> DataFrame:
    """Pairs (a, b) of cubes with two places at most ``link_km`` apart.

    One place of each cube stands for it. If the two are near enough, the cubes
    are linked; if no two points of the cubes can be, they are not. Only pairs
    between are looked at again, cut into smaller cubes.
    """
    points = places.select("latitude", "longitude").distinct().withColumn(
        "node", _node(_cube(side))).checkpoint(eager=True)
    reach = (straight_km(link_km) * (1 + 1e-9)) ** 2

    def parts(depth: int) -> DataFrame:
        """The occupied cubes of a depth, the cube each lies in, and one of its places."""
        cube, outer = _cube(side / SPLIT ** depth), _cube(side / SPLIT ** max(depth - 1, 0))
        position = F.struct("latitude", "longitude")
        keyed = points.select("node", outer.alias("outer"), cube.alias("cube"), position.alias("at"))
        if depth == DEEPEST:
            return keyed.withColumn("single", F.lit(True))
        return keyed.groupBy("node", "outer", "cube").agg(
            F.min("at").alias("at"), (F.min("at") == F.max("at")).alias("single"))

    def judged(pairs: DataFrame, depth: int) -> DataFrame:
        a, b = F.col("a_at"), F.col("b_at")
        gap = [F.greatest(F.abs(F.col("a_cube")[x] - F.col("b_cube")[x]) - 1, F.lit(0)) for x in AXES]
        apart = sum(g * g for g in gap) * (side / SPLIT ** depth) ** 2
        near = distance_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= link_km
        return (pairs.withColumn("linked", near).where(
            F.col("linked") | ((apart <= reach) & ~(F.col("a_single") & F.col("b_single"))))
                .select("a", "b", "a_cube", "b_cube", "linked").checkpoint(eager=True))

    def side_of(cells: DataFrame, name: str) -> DataFrame:
        return cells.select(F.col("node").alias(name), F.col("outer").alias(f"{name}_outer"), *[
            F.col(c).alias(f"{name}_{c}") for c in ("cube", "at", "single")])

    cells = parts(0)
    steps = F.sequence(F.lit(-2), F.lit(2))  # cubes further off are out of reach
    around = side_of(cells, "a")
    for x in AXES:
        around = around.withColumn(f"_{x}", F.explode(steps))
    beside = F.struct(*[(F.col("a_cube")[x] + F.col(f"_{x}")).alias(x) for x in AXES])
    pairs = around.withColumn("b_cube", beside).join(
        side_of(cells, "b"), "b_cube").where("a < b")
    links = None
    for depth in range(DEEPEST + 1):
        pairs = judged(pairs, depth)
        linked = pairs.where("linked").select("a", "b").distinct()
        links = linked if links is None else links.unionByName(linked)
        left = pairs.where("not linked").join(linked, ["a", "b"], "left_anti")
        if depth == DEEPEST or left.isEmpty():
            break
        left = left.select("a", "b", F.col("a_cube").alias("a_outer"), F.col("b_cube").alias("b_outer"))
        cells = parts(depth + 1)
        pairs = (left.join(side_of(cells, "a"), ["a", "a_outer"])
                 .join(side_of(cells, "b"), ["b", "b_outer"]))
    return links
