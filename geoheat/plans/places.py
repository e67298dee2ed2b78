"""Queries over the register of places: the register itself, the height of every
place, urban areas, markers that don't hide each other, names with typing errors,
and population density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import (areas, density, heights, ingest, larger, markers, spellings,
                               visible)
from geoheat.operators.register import PLACE, populated
from geoheat.operators.register import city_register as merged_lines
from geoheat.plans.sql import (CITIES_CTE, ELEVATION_CTE, REGISTER_CTE, distance_sql, with_ctes)
from geoheat.session import ensure_checkpoint_dir, output_root
from geoheat.sinks.files import write_table
from geoheat.sources import tables


def register_rows(spark: SparkSession, root: str) -> DataFrame:
    """The register, worked out once for all later uses."""
    ensure_checkpoint_dir(spark)
    return merged_lines(tables.city_lines(spark, root)).checkpoint(eager=True)


def city_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per place with its last known population and display name, so that
    totals count nobody twice. Replaces the stored table ``city_register``."""
    path = f"{output_root(spark)}/city_register"
    write_table(merged_lines(tables.city_lines(spark, root)), path)
    return tables.read_stored(spark, path)


CITY_REGISTER_SQL = with_ctes(CITIES_CTE, REGISTER_CTE, body="""
SELECT country, region, city, latitude, longitude, accent_city, population,
       timezone('UTC', population_loaded_at) AS population_loaded_at FROM register""")


def city_heights(spark: SparkSession, root: str) -> DataFrame:
    """How high each place lies: the height of the nearest elevation point within
    10 km, and the distance to it. Places without one give no row."""
    points = heights.measured(ingest.valid_elevation(
        ingest.load_elevation(tables.dem_lines(spark, root))))
    places = register_rows(spark, root).select(*PLACE, "population")
    return heights.nearest_heights(places, points).select(
        *PLACE, "population", "height", "distance_km")


CITY_HEIGHTS_SQL = with_ctes(CITIES_CTE, REGISTER_CTE, ELEVATION_CTE, body=f"""
, points AS (
  SELECT latitude, longitude, min(height) AS height FROM valid_elevation
  WHERE height <> -32768 GROUP BY ALL
), near AS (
  SELECT p.country, p.region, p.city, p.latitude, p.longitude, p.population, e.height,
         {distance_sql('p', 'e')} AS distance_km
  FROM register p JOIN points e
    ON e.latitude BETWEEN p.latitude - 0.09 AND p.latitude + 0.09
  WHERE {distance_sql('p', 'e')} <= 10
)
SELECT * FROM near QUALIFY row_number() OVER (
  PARTITION BY country, region, city, latitude, longitude ORDER BY distance_km, height) = 1""")


def urban_areas(spark: SparkSession, root: str) -> DataFrame:
    """Places joined by distances of at most 25 km, across all borders, with the
    main place and the total population of each area."""
    return areas.urban_areas(populated(register_rows(spark, root)))


URBAN_AREAS_SQL = "WITH RECURSIVE" + with_ctes(CITIES_CTE, REGISTER_CTE, body=f"""
, p AS (
  SELECT *, row_number() OVER (ORDER BY population DESC, country, region, city,
                               latitude, longitude) AS id
  FROM register WHERE population IS NOT NULL
), links AS (
  SELECT a.id AS a, b.id AS b FROM p a JOIN p b
    ON b.latitude BETWEEN a.latitude - 0.23 AND a.latitude + 0.23
  WHERE {distance_sql('a', 'b')} <= 25
), reached AS (
  SELECT id AS a, id AS b FROM p
  UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), areas AS (SELECT a AS id, min(b) AS main FROM reached GROUP BY a)
SELECT m.country, m.region, m.city, m.latitude, m.longitude, count(*) AS n_places,
       CAST(sum(p.population) AS BIGINT) AS population
FROM areas JOIN p USING (id) JOIN p m ON m.id = areas.main GROUP BY ALL""").removeprefix("WITH")


def visible_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers of the largest places, without circles that overlap a larger one
    already shown, with colour classes and radii as on the country map."""
    return markers.markers(visible.visible_places(populated(register_rows(spark, root))))


def nearest_larger_place(spark: SparkSession, root: str) -> DataFrame:
    """For every place the nearest larger one and its distance, so that each zoom can
    show the places that no larger one is near."""
    return larger.nearest_larger(populated(register_rows(spark, root)))


NEAREST_LARGER_PLACE_SQL = with_ctes(CITIES_CTE, REGISTER_CTE, body=f"""
, p AS (
  SELECT country, region, city, latitude, longitude, population FROM register
  WHERE population IS NOT NULL
), near AS (
  SELECT a.*, b.country AS larger_country, b.region AS larger_region, b.city AS larger_city,
         b.latitude AS larger_latitude, b.longitude AS larger_longitude,
         b.population AS larger_population,
         CASE WHEN b.city IS NOT NULL THEN {distance_sql('a', 'b')} END AS distance_km
  FROM p a LEFT JOIN p b ON b.population > a.population
)
SELECT * FROM near QUALIFY row_number() OVER (
  PARTITION BY country, region, city, latitude, longitude ORDER BY distance_km, larger_country,
  larger_region, larger_city, larger_latitude, larger_longitude) = 1""")


def place_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each census place with the register's place of the same name, or nearly the
    same, within 10 km, to fill in populations that the city files lack."""
    return spellings.match_places(tables.census_places(spark, root), register_rows(spark, root))


PLACE_SPELLINGS_SQL = with_ctes(CITIES_CTE, REGISTER_CTE, body=rf"""
, census AS (
  -- DuckDB compares bytes. The register's names are ASCII, so any other letter
  -- of a typed name is one wrong character, as '?' is.
  SELECT *, regexp_replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')),
                           '[^\x00-\x7F]', '?', 'g') AS plain FROM census_places
), found AS (
  SELECT c.place_id, p.country, p.region, p.city, p.latitude, p.longitude,
         CAST(damerau_levenshtein(lower(trim(p.city)), c.plain) AS INTEGER) AS errors,
         {distance_sql('c', 'p')} AS distance_km, p.population AS register_population
  FROM census c JOIN register p ON p.latitude BETWEEN c.latitude - 0.09 AND c.latitude + 0.09
  WHERE c.plain <> '' AND c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180
    AND {distance_sql('c', 'p')} <= 10
    AND damerau_levenshtein(lower(trim(p.city)), c.plain) <= 1
  QUALIFY row_number() OVER (PARTITION BY c.place_id ORDER BY errors, distance_km, country,
                             region, city, p.latitude, p.longitude) = 1
)
SELECT c.place_id, f.* EXCLUDE (place_id), c.population AS census_population
FROM census_places c LEFT JOIN found f USING (place_id)""")


def population_density(spark: SparkSession, root: str) -> DataFrame:
    """People per square kilometre on the map's grid at every zoom, spread softly
    over neighbouring cells. Replaces one stored table per zoom."""
    ensure_checkpoint_dir(spark)
    zooms = tables.zoom_list(tables.zoom_levels(spark, root))
    rows = density.population_density(
        merged_lines(tables.city_lines(spark, root)), zooms).checkpoint(eager=True)
    result = None
    for z in zooms:
        path = f"{output_root(spark)}/population_density_{z.zoom}"
        write_table(rows.where(F.col("zoom") == z.zoom), path)
        part = tables.read_stored(spark, path)
        result = part if result is None else result.unionByName(part)
    return rows if result is None else result


POPULATION_DENSITY_SQL = with_ctes(CITIES_CTE, REGISTER_CTE, body="""
, shared AS (
  SELECT z.*, least(greatest(least(CAST(floor((latitude + 90) / lat_step) AS INTEGER), n_rows - 1)
                             + down, 0), n_rows - 1) AS cell_row,
         (least(CAST(floor((longitude + 180) / lon_step) AS INTEGER), n_cols - 1)
          + right_by + n_cols) % n_cols AS cell_col,
         population / (4.0 * (1 + abs(down)) * (1 + abs(right_by))) AS share
  FROM register CROSS JOIN zoom_levels z CROSS JOIN (VALUES (-1), (0), (1)) AS d(down)
       CROSS JOIN (VALUES (-1), (0), (1)) AS r(right_by)
  WHERE population > 0
)
SELECT zoom, cell_row, cell_col, -90 + (cell_row + 0.5) * lat_step AS latitude,
       -180 + (cell_col + 0.5) * lon_step AS longitude, sum(share) AS population,
       sum(share) / (6371.0 * 6371.0 * radians(lon_step)
         * (sin(radians(-90 + (cell_row + 1) * lat_step)) - sin(radians(-90 + cell_row * lat_step))))
         AS density
FROM shared GROUP BY zoom, cell_row, cell_col, lat_step, lon_step""")
