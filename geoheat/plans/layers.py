"""Heat-map layer queries and the job that stores the city layers."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import ingest, layers, markers, ranking
from geoheat.operators.cells import cell_value, to_cells
from geoheat.plans.cities import valid_city_rows
from geoheat.plans.sql import CITIES_CTE, class_sql, colour_sql, with_ctes
from geoheat.schemas import ALL_QUALIFIERS, CITY_FAMILY, CITY_TABLES, KEY_QUALIFIERS
from geoheat.session import ensure_checkpoint_dir, new_run_dir, output_root
from geoheat.sinks.files import write_table
from geoheat.sources import tables


def _layer_sql(keys: str) -> str:
    return with_ctes(CITIES_CTE, body=f"""
SELECT {keys}, CAST(sum(population) AS BIGINT) AS population,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM valid_cities GROUP BY {keys}""")


def country_layer(spark: SparkSession, root: str) -> DataFrame:
    """Total population and mean position of the valid cities per country."""
    return layers.country_layer(valid_city_rows(spark, root))


COUNTRY_LAYER_SQL = _layer_sql("country")


def region_layer(spark: SparkSession, root: str) -> DataFrame:
    """The same per region code alone."""
    return layers.region_layer(valid_city_rows(spark, root))


REGION_LAYER_SQL = _layer_sql("region")


def city_layer(spark: SparkSession, root: str) -> DataFrame:
    """The same per city name alone."""
    return layers.city_layer(valid_city_rows(spark, root))


CITY_LAYER_SQL = _layer_sql("city")


def region_layer_qualified(spark: SparkSession, root: str) -> DataFrame:
    """The region layer with regions told apart by their country."""
    return layers.region_layer(valid_city_rows(spark, root), qualified=True)


REGION_LAYER_QUALIFIED_SQL = _layer_sql("country, region")


def city_layer_qualified(spark: SparkSession, root: str) -> DataFrame:
    """The city layer with cities told apart by country and region."""
    return layers.city_layer(valid_city_rows(spark, root), qualified=True)


CITY_LAYER_QUALIFIED_SQL = _layer_sql("country, region, city")


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the four city levels."""
    return layers.layer_counts(valid_city_rows(spark, root))


LAYER_COUNTS_SQL = with_ctes(CITIES_CTE, body="""
SELECT 'all' AS level, count(*) AS n FROM valid_cities
UNION ALL SELECT 'country', count(DISTINCT country) FROM valid_cities
UNION ALL SELECT 'region', count(DISTINCT region) FROM valid_cities
UNION ALL SELECT 'city', count(DISTINCT city) FROM valid_cities""")


# --- the stored layers ---------------------------------------------------------

def city_heat_layers(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the four city levels; return them as stored."""
    return build_city_layers(tables.city_lines(spark, root),
                             new_run_dir(output_root(spark), "city_heat_layers"))


CITY_HEAT_LAYERS_SQL = with_ctes(CITIES_CTE, body="""
SELECT 'all' AS level, country, region, city, population, latitude, longitude FROM valid_cities
UNION ALL
SELECT 'country', country, NULL, NULL, CAST(sum(population) AS BIGINT), avg(latitude), avg(longitude)
FROM valid_cities GROUP BY country
UNION ALL
SELECT 'region', NULL, region, NULL, CAST(sum(population) AS BIGINT), avg(latitude), avg(longitude)
FROM valid_cities GROUP BY region
UNION ALL
SELECT 'city', NULL, NULL, city, CAST(sum(population) AS BIGINT), avg(latitude), avg(longitude)
FROM valid_cities GROUP BY city""")


DETAIL_COLUMNS = ["country", "region", "city", "population", "latitude", "longitude"]


def build_city_layers(lines: DataFrame, out: str) -> DataFrame:
    """The heat-map build, writing under ``out``:

    * ``cities_all``: the valid detail rows, repeats kept;
    * ``cities_country``, ``cities_region``, ``cities_city``: the layers;
    * ``layer_cells``: every table as text cells keyed ROW0, ROW1, ...
      within the table, partitioned by table_name;
    * ``layer_counts``: the row count of each level, 0 for an empty one.

    Each table is replaced as a whole. The lines are parsed once; the layers
    are aggregated from the stored detail table with grouping sets (one scan,
    one shuffle), and the three layers are numbered in key order together,
    restarting at ROW0 per table. Returns the four levels read back.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    valid = ingest.valid_cities(ingest.load_cities(lines)).select(*DETAIL_COLUMNS)
    detail_path = f"{out}/{CITY_TABLES['all']}"
    write_table(valid, detail_path)
    detail = tables.read_stored(spark, detail_path)

    levels = layers.aggregate_levels(detail).checkpoint(eager=True)
    write_table(layers.count_levels(levels), f"{out}/layer_counts")
    keyed_levels = levels.where(F.col("level") != "all")
    for level in layers.LEVELS:
        write_table(keyed_levels.where(F.col("level") == level).select(
            level, "population", "latitude", "longitude"), f"{out}/{CITY_TABLES[level]}")

    written_at = F.lit(datetime.datetime.now(datetime.timezone.utc)).cast("timestamp")
    detail_cells = _detail_cells(detail)
    layer_cells = _layer_cells(keyed_levels)
    cells = detail_cells.unionByName(layer_cells).withColumn("written_at", written_at)
    write_table(cells, f"{out}/layer_cells", partition_by=["table_name"])
    return stored_city_layers(spark, out)


def _detail_cells(detail: DataFrame) -> DataFrame:
    """Cells of the stored detail table, numbered in its scan order."""
    numbered = _with_row_key(ranking.number_rows(detail, order=[]))
    fields = {ALL_QUALIFIERS[c]: (c, _kind(c)) for c in DETAIL_COLUMNS}
    return (to_cells(numbered, CITY_FAMILY, fields)
            .withColumn("table_name", F.lit(CITY_TABLES["all"])))


def _layer_cells(keyed_levels: DataFrame) -> DataFrame:
    """Cells of the three layers, numbered in key order within each layer.

    The key cell's qualifier depends on the level ('pays', 'region' or
    'city'); population, latitude and longitude follow.
    """
    key = F.coalesce("country", "region", "city")
    numbered = _with_row_key(ranking.number_rows(
        keyed_levels.withColumn("key", key), ["key"], partition_by=["level"],
        max_groups=len(layers.LEVELS)))
    table_of = F.create_map(*[F.lit(x) for lv in layers.LEVELS for x in (lv, CITY_TABLES[lv])])
    qualifier_of = F.create_map(*[F.lit(x) for lv in layers.LEVELS
                                  for x in (lv, KEY_QUALIFIERS[lv])])
    measures = {"population": ("population", "integer"), "latitude": ("latitude", "double"),
                "longitude": ("longitude", "double")}
    values = [F.struct(qualifier_of[F.col("level")].alias("qualifier"),
                       F.col("key").alias("value")),
              *[F.struct(F.lit(q).alias("qualifier"), cell_value(c, kind).alias("value"))
                for q, (c, kind) in measures.items()]]
    return (numbered.select(table_of[F.col("level")].alias("table_name"), "row_key",
                            F.explode(F.array(*values)).alias("_c"))
            .select("table_name", "row_key", F.lit(CITY_FAMILY).alias("family"),
                    "_c.qualifier", "_c.value")
            .where(F.col("value").isNotNull()))


def _kind(column: str) -> str:
    return {"population": "integer", "latitude": "double", "longitude": "double"}.get(column, "text")


def _with_row_key(numbered: DataFrame) -> DataFrame:
    return numbered.withColumn("row_key", F.concat(F.lit("ROW"), F.col("ordinal").cast("string")))


def stored_city_layers(spark: SparkSession, out: str) -> DataFrame:
    """The four stored city levels as one DataFrame."""
    parts = [tables.read_stored(spark, f"{out}/{CITY_TABLES['all']}").select(
        F.lit("all").alias("level"), *DETAIL_COLUMNS)]
    for level in layers.LEVELS:
        t = tables.read_stored(spark, f"{out}/{CITY_TABLES[level]}")
        parts.append(t.select(
            F.lit(level).alias("level"),
            *[(F.col(k) if k == level else F.lit(None).cast("string")).alias(k)
              for k in layers.LEVELS],
            "population", "latitude", "longitude"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- keys, thinning and markers of the computed layers ----------------------------

def row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Country layer with gap-free ordinals and ROW keys in country order."""
    return ranking.row_keys(country_layer(spark, root), ["country"])


ROW_KEYS_SQL = with_ctes(CITIES_CTE, body="""
, l AS (
  SELECT country, CAST(sum(population) AS BIGINT) AS population,
         avg(latitude) AS latitude, avg(longitude) AS longitude
  FROM valid_cities GROUP BY country
)
SELECT *, row_number() OVER (ORDER BY country COLLATE C) - 1 AS ordinal,
       'ROW' || CAST(row_number() OVER (ORDER BY country COLLATE C) - 1 AS VARCHAR) AS row_key
FROM l""")


def layer_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """The country layer as text cells keyed in country order, also stored
    as a table in a new folder."""
    keyed = row_keys(spark, root)
    cells = to_cells(keyed, CITY_FAMILY, {
        "pays": ("country", "text"), "population": ("population", "integer"),
        "latitude": ("latitude", "double"), "longitude": ("longitude", "double")})
    path = new_run_dir(output_root(spark), "country_layer_cells")
    write_table(cells, path)
    return tables.read_stored(spark, path)


def thin_layer(spark: SparkSession, root: str) -> DataFrame:
    """City layer thinned to positions 0, 2, 4, ... in name order."""
    return ranking.thin_layer(city_layer(spark, root), ["city"], every=2)


THIN_LAYER_SQL = with_ctes(CITIES_CTE, body="""
, l AS (
  SELECT city, CAST(sum(population) AS BIGINT) AS population,
         avg(latitude) AS latitude, avg(longitude) AS longitude
  FROM valid_cities GROUP BY city
)
SELECT city, population, latitude, longitude FROM (
  SELECT *, row_number() OVER (ORDER BY city COLLATE C) - 1 AS o FROM l
) WHERE o % 2 = 0""")


def layer_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest country population, floored at zero."""
    return markers.layer_max(country_layer(spark, root))


LAYER_MAX_SQL = with_ctes(CITIES_CTE, body="""
, l AS (SELECT sum(population) AS population FROM valid_cities GROUP BY country)
SELECT CAST(greatest(coalesce(max(population), 0), 0) AS BIGINT) AS max_population FROM l""")


def colour_class(spark: SparkSession, root: str) -> DataFrame:
    """Five equal-width colour classes of the country layer."""
    return markers.with_colour_class(country_layer(spark, root)).select(
        "country", "population", "colour_class", "colour")


COLOUR_CLASS_SQL = with_ctes(CITIES_CTE, body=f"""
, l AS (SELECT country, CAST(sum(population) AS BIGINT) AS population FROM valid_cities GROUP BY country)
, m AS (SELECT greatest(coalesce(max(population), 0), 0) AS mx FROM l)
, c AS (SELECT country, population, {class_sql('population', 'mx')} AS colour_class FROM l, m)
SELECT country, population, colour_class, {colour_sql('colour_class')} AS colour FROM c""")


def marker_radius(spark: SparkSession, root: str) -> DataFrame:
    """Radius per country with area following population (scale 20)."""
    return markers.with_radius(country_layer(spark, root)).select("country", "population", "radius")


MARKER_RADIUS_SQL = with_ctes(CITIES_CTE, body="""
, l AS (SELECT country, CAST(sum(population) AS BIGINT) AS population FROM valid_cities GROUP BY country)
SELECT country, population,
       CASE WHEN population < 0 THEN 0.0 ELSE sqrt(population) * 20 END AS radius FROM l""")


def city_layer_levels(spark: SparkSession, root: str) -> DataFrame:
    """The four city levels computed without storing them: the valid detail
    rows and the three layers from one grouping-set aggregation."""
    return layers.city_layers(valid_city_rows(spark, root))
