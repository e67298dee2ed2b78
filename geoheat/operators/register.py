"""The register of places: one row per place, with what was last known of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.operators.ingest import load_cities

# What tells one place from another.
PLACE = ("country", "region", "city", "latitude", "longitude")
PLACE_SCHEMA = "country string, region string, city string, latitude double, longitude double"


def city_register(lines: DataFrame) -> DataFrame:
    """Merge city lines into one row per place.

    A line that was loaded several times counts from its first load on, so
    loading a file again changes nothing. Of a place's lines the last loaded
    usable population and display name hold, each on its own; at equal load
    times the greatest. Country codes are trimmed and put in lower case.
    Lines without a country, region, city or position on the globe are left out.

    Lines are reduced first by themselves, then by place: both shuffles combine
    in each task, so neither a file loaded many times nor a place with many
    lines fills a single one.
    """
    once = lines.groupBy("file_name", "line_no", "line").agg(F.min("loaded_at").alias("loaded_at"))
    country = F.lower(F.regexp_replace("country", r"^\s+|\s+$", ""))
    places = (load_cities(once, keep=("loaded_at",)).withColumn("country", country)
              .where("country != '' and region != '' and city != ''")
              .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)))
    return places.groupBy(*PLACE).agg(
        _last("accent_city", F.col("accent_city").isNotNull()).alias("_name"),
        _last("population", F.col("population") >= 0).alias("_population"),
    ).select(*PLACE, F.col("_name.accent_city").alias("accent_city"),
             F.col("_population.population").alias("population"),
             F.col("_population.loaded_at").alias("population_loaded_at"))


def _last(value: str, usable: Column) -> Column:
    return F.max(F.when(usable, F.struct("loaded_at", value)))


def populated(register: DataFrame) -> DataFrame:
    """The places whose population is known, without their history."""
    return register.where(F.col("population").isNotNull()).select(*PLACE, "population")


def rank_order() -> Column:
    """Orders places from the largest to the smallest population; equal ones by name."""
    return F.struct((-F.col("population")).alias("less"), *PLACE)
