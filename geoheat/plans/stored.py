"""Queries over stored layers: current cell versions, typed layers rebuilt
from cells, the viewer's JSON feeds and the map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import cells as cell_ops
from geoheat.operators import history, markers, ranking
from geoheat.plans.layers import country_layer, region_layer_qualified
from geoheat.plans.sql import (CITIES_CTE, CURRENT_CELLS_CTE, CURRENT_CELLS_SELECT, class_sql,
                               colour_sql, double_sql, with_ctes)
from geoheat.schemas import CITY_FAMILY, GRID_FAMILY, HEIGHT_QUALIFIER
from geoheat.session import ensure_checkpoint_dir, new_run_dir, output_root
from geoheat.sinks.files import write_json_lines
from geoheat.sources import tables

# The viewer's feeds: feed name, stored table.
FEEDS = (("pays", "cities_country"), ("region", "cities_region"), ("ville", "cities_city"))
THINNED_FEED = "ville"


def _current(spark: SparkSession, root: str) -> DataFrame:
    return cell_ops.current_cells(tables.layer_cells(spark, root))


def read_layer(current: DataFrame, table: str, key: str | None = None,
               value: str = "population") -> DataFrame:
    """A stored layer rebuilt as typed rows: the key's text and the value,
    latitude and longitude read as numbers."""
    family = GRID_FAMILY if value == HEIGHT_QUALIFIER else CITY_FAMILY
    text = (key,) if key else ()
    numbers = ((value, "latitude", "longitude") if value == "population"
               else ("latitude", "longitude", value))
    return cell_ops.from_cells(cell_ops.table_cells(current, table, family),
                               text=text, numbers=numbers)


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every stored cell."""
    return _current(spark, root)


CURRENT_CELLS_SQL = with_ctes(CURRENT_CELLS_CTE, body=CURRENT_CELLS_SELECT)


def layer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row of every layer, with the periods in which it looked as given."""
    return history.layer_history(tables.layer_cells(spark, root))


_STATES = ", ".join(
    f"last_value(CASE WHEN qualifier = '{f}' THEN value END IGNORE NULLS) OVER w AS {f}"
    for f in history.FIELDS)
_STATE = "{" + ", ".join(f"'{f}': {f}" for f in history.FIELDS) + "}"
LAYER_HISTORY_SQL = f"""
WITH states AS (
  SELECT table_name, family, row_key, written_at, {_STATES}
  FROM layer_cells WHERE qualifier IN {history.FIELDS}
  WINDOW w AS (PARTITION BY table_name, family, row_key ORDER BY written_at)
), changes AS (
  SELECT DISTINCT * FROM states QUALIFY {_STATE} IS DISTINCT FROM lag({_STATE}) OVER (
    PARTITION BY table_name, family, row_key ORDER BY written_at)
)
SELECT table_name, family, row_key, timezone('UTC', written_at) AS valid_from,
       timezone('UTC', lead(written_at) OVER (
         PARTITION BY table_name, family, row_key ORDER BY written_at)) AS valid_to,
       {', '.join(history.FIELDS)}
FROM changes"""


def _rebuilt_ctes(table: str, family: str, text: list[str], numbers: list[str],
                  name: str = "t") -> str:
    """CTEs ending in ``name``: one row per row_key of a stored table, text
    qualifiers as stored and numeric ones read as numbers."""
    picks = [f"max(value) FILTER (WHERE qualifier = '{q}') AS {q}" for q in [*text, *numbers]]
    outs = [*text, *[f"{double_sql(q)} AS {q}" for q in numbers]]
    return f"""
, r_{name} AS (
  SELECT row_key, {', '.join(picks)} FROM current_cells
  WHERE table_name = '{table}' AND family = '{family}' GROUP BY row_key
), {name} AS (SELECT row_key, {', '.join(outs)} FROM r_{name})"""


def _rebuilt_sql(table: str, family: str, text: list[str], numbers: list[str]) -> str:
    return _rebuilt_ctes(table, family, text, numbers) + "\nSELECT * FROM t"


def cells_to_layer(spark: SparkSession, root: str) -> DataFrame:
    """The stored country layer as typed rows."""
    return read_layer(_current(spark, root), "cities_country", "pays")


CELLS_TO_LAYER_SQL = with_ctes(CURRENT_CELLS_CTE, body=_rebuilt_sql(
    "cities_country", "layer", ["pays"], ["population", "latitude", "longitude"]))


def read_stored_layer(spark: SparkSession, root: str, dataset: str = "elevation",
                      level: int = 2) -> DataFrame:
    """One stored layer chosen by dataset and level; by default the zoom-2
    elevation grid."""
    current = _current(spark, root)
    if dataset == "elevation":
        return read_layer(current, f"elevation_{level}", value=HEIGHT_QUALIFIER)
    if level == 0:
        return read_stored_cities(spark, root)
    table, key = {1: ("cities_country", "pays"), 2: ("cities_region", "region"),
                  3: ("cities_city", "city")}[level]
    return read_layer(current, table, key)


READ_STORED_LAYER_SQL = with_ctes(CURRENT_CELLS_CTE, body=_rebuilt_sql(
    "elevation_2", "grid", [], ["latitude", "longitude", "hauteur"]))


def read_stored_cities(spark: SparkSession, root: str) -> DataFrame:
    """The stored detail level: one typed row per stored city."""
    cells = _current(spark, root).where(
        (F.col("table_name") == "cities_all") & (F.col("family") == CITY_FAMILY))
    return cell_ops.from_cells(cells, text=("pays", "ville", "region"),
                               numbers=("population", "latitude", "longitude"))


def layer_json(spark: SparkSession, root: str) -> DataFrame:
    """The stored country layer as JSON objects of strings, also written as
    JSON Lines."""
    ensure_checkpoint_dir(spark)
    points = cell_ops.point_json(cells_to_layer(spark, root)).checkpoint(eager=True)
    write_json_lines(points, new_run_dir(output_root(spark), "layer_json"))
    return points


def json_feeds(current: DataFrame) -> DataFrame:
    """The viewer's feeds of stored text values; the city feed is thinned to
    every second row_key in text order."""
    parts = []
    for feed, table in FEEDS:
        rows = cell_ops.stored_text_json(cell_ops.table_cells(current, table, CITY_FAMILY))
        if feed == THINNED_FEED:
            rows = ranking.thin_layer(rows, ["row_key"], every=2)
        parts.append(rows.select(F.lit(feed).alias("feed"), "row_key", "json"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def layer_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """The three feeds, each also served as JSON Lines."""
    feeds = json_feeds(_current(spark, root)).checkpoint(eager=True)
    out = new_run_dir(output_root(spark), "layer_json_feed")
    for feed, _ in FEEDS:
        write_json_lines(feeds.where(F.col("feed") == feed),
                         f"{out}/{feed}")
    return feeds


def _feed_sql() -> str:
    parts = []
    for feed, table in FEEDS:
        body = f"""
  SELECT '{feed}' AS feed, row_key,
         json_object('pop', population, 'lat', latitude, 'lon', longitude)::VARCHAR AS json,
         row_number() OVER (ORDER BY row_key COLLATE C) - 1 AS o
  FROM (
    SELECT row_key, max(value) FILTER (WHERE qualifier = 'population') AS population,
           max(value) FILTER (WHERE qualifier = 'latitude') AS latitude,
           max(value) FILTER (WHERE qualifier = 'longitude') AS longitude
    FROM current_cells WHERE table_name = '{table}' AND family = 'layer' GROUP BY row_key
  ) WHERE population IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""
        keep = "WHERE o % 2 = 0" if feed == THINNED_FEED else ""
        parts.append(f"SELECT feed, row_key, json FROM ({body}) {keep}")
    return "\n" + "\nUNION ALL\n".join(parts)


LAYER_JSON_FEED_SQL = with_ctes(CURRENT_CELLS_CTE, body=_feed_sql())


def elevation_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every point of the three stored elevation layers as a JSON object of
    stored texts, also served as one JSON Lines folder per layer. The height is
    called pop, the member the map page sizes its circles by."""
    ensure_checkpoint_dir(spark)
    current = _current(spark, root).where(F.col("family") == GRID_FAMILY).checkpoint(eager=True)
    out = new_run_dir(output_root(spark), "elevation_json_feed")
    feeds = None
    for zoom in (1, 2, 3):
        name = f"elevation_{zoom}"
        feed = cell_ops.stored_text_json(current.where(F.col("table_name") == name),
                                         HEIGHT_QUALIFIER)
        write_json_lines(feed, f"{out}/{name}")
        feed = feed.select(F.lit(name).alias("feed"), "row_key", "json")
        feeds = feed if feeds is None else feeds.unionByName(feed)
    return feeds


# --- markers -----------------------------------------------------------------------

def _complete(layer: DataFrame, value: str = "population") -> DataFrame:
    return layer.where(F.col(value).isNotNull() & F.col("latitude").isNotNull()
                       & F.col("longitude").isNotNull())


def map_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers of the stored country layer: five colour classes and radii."""
    layer = _complete(read_layer(_current(spark, root), "cities_country", "pays"))
    return markers.markers(layer).select("row_key", "latitude", "longitude", "population",
                                         "colour_class", "colour", "radius")


def _markers_sql(table: str, family: str, key: list[str], value: str,
                 thin_by: str | None = None) -> str:
    numbers = ["latitude", "longitude", value]
    kept = "k"
    sql = _rebuilt_ctes(table, family, key, numbers) + f"""
, k AS (SELECT * FROM t
        WHERE {value} IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"""
    if thin_by:
        sql += f"""
, o AS (SELECT *, row_number() OVER (ORDER BY {thin_by} COLLATE C NULLS FIRST,
                                     row_key COLLATE C) - 1 AS pos FROM k)
, kk AS (SELECT * EXCLUDE (pos) FROM o WHERE pos % 2 = 0)"""
        kept = "kk"
    cols = ", ".join(["row_key", *key, "latitude", "longitude", value])
    return sql + f"""
, m AS (SELECT greatest(coalesce(max({value}), 0), 0) AS mx FROM {kept})
, c AS (SELECT {cols}, {class_sql(value, 'mx')} AS colour_class FROM {kept}, m)
SELECT {cols}, colour_class, {colour_sql('colour_class')} AS colour,
       CASE WHEN {value} < 0 THEN 0.0 ELSE sqrt({value}) * 20 END AS radius FROM c"""


MAP_MARKERS_SQL = with_ctes(CURRENT_CELLS_CTE, body=_markers_sql(
    "cities_country", "layer", [], "population"))


def city_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers of the stored city layer, thinned to every second row in
    (city, row_key) order before classes and radii are computed."""
    layer = _complete(read_layer(_current(spark, root), "cities_city", "city"))
    order = [F.col("city").asc_nulls_first(), F.col("row_key")]
    return markers.markers(layer, every=2, order=order).select("row_key", "city", "latitude", "longitude",
                                           "population", "colour_class", "colour", "radius")


CITY_MARKERS_SQL = with_ctes(CURRENT_CELLS_CTE, body=_markers_sql(
    "cities_city", "layer", ["city"], "population", thin_by="city"))


def region_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers of the stored region layer."""
    layer = _complete(read_layer(_current(spark, root), "cities_region", "region"))
    return markers.markers(layer).select("row_key", "region", "latitude", "longitude",
                                         "population", "colour_class", "colour", "radius")


def region_markers_qualified(spark: SparkSession, root: str) -> DataFrame:
    """Markers of the region layer with regions told apart by country, so that
    none lands between two countries sharing a region code."""
    return markers.markers(region_layer_qualified(spark, root)).select(
        "country", "region", "latitude", "longitude", "population", "colour_class", "colour",
        "radius")


REGION_MARKERS_SQL = with_ctes(CURRENT_CELLS_CTE, body=_markers_sql(
    "cities_region", "layer", ["region"], "population"))


def elevation_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers of the stored zoom-1 elevation layer, by cell height."""
    layer = _complete(read_layer(_current(spark, root), "elevation_1", value=HEIGHT_QUALIFIER),
                      HEIGHT_QUALIFIER)
    return markers.markers(layer, value=HEIGHT_QUALIFIER).select(
        "row_key", "latitude", "longitude", HEIGHT_QUALIFIER, "colour_class", "colour", "radius")


ELEVATION_MARKERS_SQL = with_ctes(CURRENT_CELLS_CTE, body=_markers_sql(
    "elevation_1", "grid", [], HEIGHT_QUALIFIER))


# --- drift between stored and recomputed layers -----------------------------------

def layer_drift(stored_layer: DataFrame, fresh: DataFrame, key: str, stored_key: str) -> DataFrame:
    """Stored layer rows beside the freshly computed ones, matched by key.

    status is 'current' when population and position agree (positions to
    1e-9 degrees), 'stale' when they differ, 'not_stored' for a key only in
    the fresh layer and 'not_in_input' for a stored key the input no longer
    gives. The fresh layer has one row per key; a stored key repeated over
    rows gives one output row per stored row. Both sides are layer-sized.
    """
    s = stored_layer.select("row_key", F.col(stored_key).alias(key),
                            F.col("population").alias("stored_population"),
                            F.col("latitude").alias("stored_latitude"),
                            F.col("longitude").alias("stored_longitude"))
    f = fresh.select(key, "population", "latitude", "longitude")
    joined = s.join(f, key, "full_outer")
    same = ((F.col("stored_population") == F.col("population"))
            & (F.abs(F.col("stored_latitude") - F.col("latitude")) <= 1e-9)
            & (F.abs(F.col("stored_longitude") - F.col("longitude")) <= 1e-9))
    status = (F.when(F.col("row_key").isNull(), "not_stored")
              .when(F.col("population").isNull() & F.col("latitude").isNull(), "not_in_input")
              .when(F.coalesce(same, F.lit(False)), "current").otherwise("stale"))
    return joined.select(key, "row_key", "stored_population", "population",
                         (F.col("population") - F.col("stored_population")).alias("population_diff"),
                         "stored_latitude", "latitude", "stored_longitude", "longitude",
                         status.alias("status"))


def stored_layer_drift(spark: SparkSession, root: str) -> DataFrame:
    """The stored country layer against the one the city lines give today."""
    stored_layer = read_layer(_current(spark, root), "cities_country", "pays")
    return layer_drift(stored_layer, country_layer(spark, root), "country", "pays")


STORED_LAYER_DRIFT_SQL = with_ctes(CURRENT_CELLS_CTE, CITIES_CTE, body=_rebuilt_ctes(
    "cities_country", "layer", ["pays"], ["population", "latitude", "longitude"], name="s") + """
, f AS (
  SELECT country, CAST(sum(population) AS BIGINT) AS population, avg(latitude) AS latitude,
         avg(longitude) AS longitude
  FROM valid_cities GROUP BY country
)
SELECT coalesce(s.pays, f.country) AS country, s.row_key, s.population AS stored_population,
       f.population, f.population - s.population AS population_diff,
       s.latitude AS stored_latitude, f.latitude, s.longitude AS stored_longitude, f.longitude,
       CASE WHEN s.row_key IS NULL THEN 'not_stored'
            WHEN f.population IS NULL AND f.latitude IS NULL THEN 'not_in_input'
            WHEN coalesce(s.population = f.population AND abs(s.latitude - f.latitude) <= 1e-9
                          AND abs(s.longitude - f.longitude) <= 1e-9, false) THEN 'current'
            ELSE 'stale' END AS status
FROM s FULL OUTER JOIN f ON s.pays = f.country""")
