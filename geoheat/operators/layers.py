"""Population layers of the heat map: totals and mean positions per key.

A layer sums population and averages each coordinate with no weights and no
care for the date line. Keys are exact text: equal region codes or city
names in different countries form one group unless the layer is qualified
by its parent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = ("country", "region", "city")
PARENTS = {"country": (), "region": ("country",), "city": ("country", "region")}
LAYER_COLUMNS = ("level", "country", "region", "city", "population", "latitude", "longitude")


def _measures():
    return [F.sum("population").cast("bigint").alias("population"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude")]


def layer(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key: 64-bit population sum and mean position."""
    return valid.groupBy(*keys).agg(*_measures())


def country_layer(valid: DataFrame) -> DataFrame:
    return layer(valid, ["country"])


def region_layer(valid: DataFrame, qualified: bool = False) -> DataFrame:
    return layer(valid, [*PARENTS["region"], "region"] if qualified else ["region"])


def city_layer(valid: DataFrame, qualified: bool = False) -> DataFrame:
    return layer(valid, [*PARENTS["city"], "city"] if qualified else ["city"])


def aggregate_levels(valid: DataFrame) -> DataFrame:
    """The country, region and city layers from one scan and one shuffle.

    Grouping sets expand each row once per level before partial
    aggregation, so the three layers share a single exchange. The other two
    key columns of a level are NULL; an extra grand-total set gives the
    row count of the detail level.
    """
    grouped = valid.groupingSets([["country"], ["region"], ["city"], []],
                                 "country", "region", "city")
    gid = F.grouping_id("country", "region", "city")
    return grouped.agg(*_measures(), F.count(F.lit(1)).alias("n_rows"), gid.alias("_gid")).select(
        F.when(F.col("_gid") == 3, "country").when(F.col("_gid") == 5, "region")
        .when(F.col("_gid") == 6, "city").otherwise("all").alias("level"),
        "country", "region", "city", "population", "latitude", "longitude", "n_rows")


def detail_level(valid: DataFrame) -> DataFrame:
    """The 'all' level: every valid row, repeats kept."""
    return valid.select(F.lit("all").alias("level"), "country", "region", "city",
                        "population", "latitude", "longitude")


def city_layers(valid: DataFrame) -> DataFrame:
    """All four levels: the valid detail rows and the three layers."""
    levels = aggregate_levels(valid).where(F.col("level") != "all").drop("n_rows")
    return detail_level(valid).unionByName(levels)


def layer_counts(valid: DataFrame) -> DataFrame:
    """Row count of each level: valid rows, then distinct countries, regions
    and cities, from the same grouping-set aggregation as the layers."""
    return count_levels(aggregate_levels(valid))


def count_levels(levels: DataFrame) -> DataFrame:
    """Row count of each level of ``aggregate_levels``; an empty level gives 0."""
    counted = levels.groupBy("level").agg(
        F.sum(F.when(F.col("level") == "all", F.col("n_rows")).otherwise(F.lit(1)))
        .cast("bigint").alias("n"))
    wanted = levels.sparkSession.createDataFrame([(lv,) for lv in ("all", *LEVELS)], "level string")
    return (F.broadcast(wanted).join(counted, "level", "left")
            .select("level", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
