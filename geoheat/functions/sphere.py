"""Distances on the globe, taken as a sphere, and cubes that find what is near.

Latitude and longitude bend around the poles and break at the date line. Points
are therefore put into cubes of the space the sphere lies in: two points within
a distance of each other always lie in the same cube or in cubes that a ball of
that radius touches, wherever on the globe they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance, rounded to a micrometre so that equal distances
    compare as equal whichever way they were computed."""
    half_lat = F.sin(F.radians(lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    exact = F.asin(F.least(F.sqrt(h), F.lit(1.0))) * (2 * EARTH_KM)
    return F.rint(exact * 1e9) / 1e9


def straight_km(distance: float) -> float:
    """Length of the straight line between two points a great-circle distance apart."""
    return 2 * EARTH_KM * math.sin(min(distance / (2 * EARTH_KM), math.pi / 2))


def place_in_space(lat: Column, lon: Column) -> dict[str, Column]:
    """Coordinates of a point of the globe in kilometres from its centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM,
            "z": F.sin(lat) * EARTH_KM}


def _cube(axes) -> Column:
    return F.struct(*[F.col(a) if isinstance(a, str) else a for a in axes])


def with_cube(df: DataFrame, side: float, name: str = "cube") -> DataFrame:
    """Add the cube of ``side`` km that holds each row's latitude and longitude."""
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    return df.withColumn(name, _cube(
        F.floor(at[a] / side).cast("int").alias(a) for a in AXES))


def with_near_cubes(df: DataFrame, side: float, reach: float | Column,
                    name: str = "cube") -> DataFrame:
    """Each row once per cube of ``side`` km that may hold a point within
    ``reach`` km of it: at most eight if ``side`` is twice the reach or more."""
    at = place_in_space(F.col("latitude"), F.col("longitude"))
    columns = df.columns
    for a in AXES:
        df = df.select("*", F.explode(F.sequence(
            F.floor((at[a] - reach) / side).cast("int"),
            F.floor((at[a] + reach) / side).cast("int"))).alias(f"_{a}"))
    return df.select(*columns, _cube(F.col(f"_{a}").alias(a) for a in AXES).alias(name))
