"""Streaming queries over a data folder: each reads a line or cell table as
a stream of files, runs until every available file is processed and
returns the tables it published. Each call uses a new checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.plans.cities import CITY_COUNTERS_SQL, TOP_K_CITIES_SQL
from geoheat.plans.elevation import ELEVATION_PYRAMID_SQL
from geoheat.plans.sql import CITIES_CTE, with_ctes
from geoheat.plans.stored import CURRENT_CELLS_SQL
from geoheat.schemas import CITY_LINES_SCHEMA, DEM_LINES_SCHEMA, LAYER_CELLS_SCHEMA
from geoheat.sources import tables
from geoheat.streaming import jobs
from geoheat.streaming.common import stream_locations


def city_layers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Country, region and city layers kept current as city lines arrive."""
    checkpoint, out = stream_locations(spark, "city_layers")
    lines = tables.stream_table(spark, root, "city_lines", CITY_LINES_SCHEMA)
    jobs.run_city_layers(lines, out, checkpoint)
    return jobs.published_city_layers(spark, out)


CITY_LAYERS_STREAM_SQL = with_ctes(CITIES_CTE, body="""
SELECT 'country' AS level, country, NULL AS region, NULL AS city,
       CAST(sum(population) AS BIGINT) AS population, avg(latitude) AS latitude,
       avg(longitude) AS longitude
FROM valid_cities GROUP BY country
UNION ALL
SELECT 'region', NULL, region, NULL, CAST(sum(population) AS BIGINT), avg(latitude), avg(longitude)
FROM valid_cities GROUP BY region
UNION ALL
SELECT 'city', NULL, NULL, city, CAST(sum(population) AS BIGINT), avg(latitude), avg(longitude)
FROM valid_cities GROUP BY city""")


def elevation_grid_stream(spark: SparkSession, root: str) -> DataFrame:
    """The elevation pyramid kept current as elevation lines arrive."""
    checkpoint, out = stream_locations(spark, "elevation_grid")
    zooms = tables.zoom_list(tables.zoom_levels(spark, root))
    lines = tables.stream_table(spark, root, "dem_lines", DEM_LINES_SCHEMA)
    jobs.run_pyramid(lines, zooms, out, checkpoint)
    return jobs.published_pyramid(spark, zooms, out)


ELEVATION_GRID_STREAM_SQL = ELEVATION_PYRAMID_SQL


def city_counters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running city counters as lines arrive."""
    checkpoint, out = stream_locations(spark, "city_counters")
    lines = tables.stream_table(spark, root, "city_lines", CITY_LINES_SCHEMA)
    jobs.run_city_counters(lines, out, checkpoint)
    return tables.read_stored(spark, out)


CITY_COUNTERS_STREAM_SQL = CITY_COUNTERS_SQL


def top_k_cities_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest distinct populations kept current as lines arrive."""
    checkpoint, out = stream_locations(spark, "top_k_cities")
    lines = tables.stream_table(spark, root, "city_lines", CITY_LINES_SCHEMA)
    jobs.run_top_k(lines, out, checkpoint)
    return jobs.published_top_k(spark, out)


TOP_K_CITIES_STREAM_SQL = TOP_K_CITIES_SQL


def current_cells_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stored cell table upserted as cell writes arrive."""
    checkpoint, out = stream_locations(spark, "current_cells")
    cells = tables.stream_table(spark, root, "layer_cells", LAYER_CELLS_SCHEMA)
    jobs.run_current_cells(cells, out, checkpoint)
    return jobs.published_cells(spark, out)


CURRENT_CELLS_STREAM_SQL = CURRENT_CELLS_SQL
