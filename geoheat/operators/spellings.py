"""Finding places by names that may hold a typing error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.sphere import EARTH_KM, distance_km, with_cube, with_near_cubes
from geoheat.operators.register import PLACE

NEAR_KM = 10.0
# Side of the cubes in which names meet, as a multiple of the distance looked at: with
# larger cubes a census place lies near fewer of them, but meets more places far away.
CUBE_REACHES = 4


def plain_name(name: Column) -> Column:
    """A name in lower case without white space around it."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def spellings(name: Column, lengths_off: Sequence[int] = (0,)) -> Column:
    """How a name begins and ends, without the one character between.

    A typing error, be it a swap of two neighbours, leaves a name's beginning or its
    end as it was. Cut for the same length, two names one error apart therefore share
    one of the two. ``lengths_off`` gives the lengths to cut for, from the name's own.
    """
    found = []
    for off in lengths_off:
        length = F.length(name) + off
        begin = F.greatest(F.floor((length - 1) / 2), F.lit(0)).cast("int")
        end = F.floor(length / 2).cast("int")
        found += [F.struct(length.alias("length"), F.lit(at_end).alias("at_end"), text.alias("text"))
                  for at_end, text in ((False, F.substring(name, F.lit(1), begin)),
                                       (True, F.substring(name, F.length(name) - end + 1, end)))]
    return F.array(*found)


def typing_errors(a: Column, b: Column) -> Column:
    """0 for equal names, 1 for names one typing error apart, else NULL."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
        F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    # Two swapped characters count as two changed ones, so few names need the search for a swap.
    changes = F.levenshtein(a, b, 2)
    return (F.when(changes.between(0, 1), changes)
            .when((changes == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & swapped, 1))


def _meeting_keys(name: str, lengths_off: Sequence[int] = (0,)) -> Column:
    """One row per part of a name, as a single number for the part and its cube."""
    return F.explode(F.transform(spellings(F.col(name), lengths_off),
                                 lambda s: F.xxhash64("cube", s))).alias("key")


def match_places(census: DataFrame, register: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """Each census place with the register's place of nearly the same name nearby.

    The place with the fewest typing errors (0 or 1) counts, then the nearest, then
    the smallest by name and position; its columns are NULL where none fits. Names
    meet through a beginning or end they share within a cube of space, so neither a
    common name nor a crowded area is compared as a whole.
    """
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    side = CUBE_REACHES * near_km
    listed = with_near_cubes(
        census.where(on_globe).select("place_id", "latitude", "longitude",
                                      plain_name(F.col("name")).alias("name")).where("name != ''"),
        side, near_km)
    listed = listed.select("place_id", "name", F.col("latitude").alias("_lat"),
                           F.col("longitude").alias("_lon"), _meeting_keys("name", (-1, 0, 1)))
    known = with_cube(register.select(*PLACE, "population",
                                      plain_name(F.col("city")).alias("_name")), side)
    known = known.select(*PLACE, "population", "_name", _meeting_keys("_name"))
    distance = distance_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    # Most pairs are told apart by latitude or name, before any distance is worked out.
    most_degrees = math.degrees(near_km / EARTH_KM) + 1e-6
    # Spark doesn't see how many rows the spellings make, and would broadcast them all.
    best = (listed.hint("merge").join(known, "key")
            .where((F.abs(F.col("latitude") - F.col("_lat")) <= most_degrees)
                   & (F.levenshtein("name", "_name", 2) >= 0) & (distance <= near_km))
            .select("place_id", typing_errors(F.col("name"), F.col("_name")).alias("errors"),
                    distance.alias("distance_km"), *PLACE, "population")
            .where("errors is not null")
            .groupBy("place_id").agg(F.min(F.struct(
                "errors", "distance_km", *PLACE, "population")).alias("best")))
    return census.select("place_id", F.col("population").alias("census_population")).join(
        best, "place_id", "left").select(
            "place_id", *[F.col("best")[c].alias(c) for c in (*PLACE, "errors", "distance_km")],
            F.col("best.population").alias("register_population"), "census_population")
