"""Shared parts of the SQL texts that state what each query returns.

They are written for DuckDB over the input tables registered as views under
their own names, and give the typed views of the line tables.
"""

from geoheat.schemas import PALETTE

# Whole decimal integer, and decimal number with optional exponent, as in
# geoheat.functions.parsing; white space around the text is allowed.
_INT = r"'\s*[+-]?[0-9]+\s*'"
_DEC = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def long_sql(x: str) -> str:
    """A whole integer read from text, as in geoheat.functions.parsing.to_long."""
    return (f"CASE WHEN regexp_full_match({x}, {_INT}) "
            rf"THEN try_cast(regexp_replace({x}, '^\s+|\s+$', '', 'g') AS BIGINT) END")


def double_sql(x: str) -> str:
    """A decimal number read from text, as in geoheat.functions.parsing.to_double."""
    value = rf"try_cast(regexp_replace({x}, '^\s+|\s+$', '', 'g') AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({x}, {_DEC}) AND NOT isinf({value}) "
            f"THEN {value} END")


CITIES_CTE = f"""
city_parts AS (
  SELECT file_name, line_no, line, loaded_at, string_split(line, ',') AS p FROM city_lines
),
cities_full AS (
  SELECT file_name, line_no, line, loaded_at,
         nullif(p[1], '') AS country, nullif(p[2], '') AS city,
         nullif(p[3], '') AS accent_city, nullif(p[4], '') AS region,
         {long_sql('p[5]')} AS population,
         {double_sql('p[6]')} AS latitude,
         {double_sql('p[7]')} AS longitude
  FROM city_parts WHERE p[5] IS DISTINCT FROM 'Population'
),
cities AS (
  SELECT country, city, accent_city, region, population, latitude, longitude FROM cities_full
),
valid_cities AS (
  SELECT * FROM cities
  WHERE population IS NOT NULL AND population <> -1 AND country IS NOT NULL
    AND region IS NOT NULL AND city IS NOT NULL
    AND latitude > -91 AND latitude < 91 AND longitude > -181 AND longitude < 181
)"""

REGISTER_CTE = r"""
register AS (
  SELECT country, region, city, latitude, longitude, accents.v AS accent_city,
         populations.v AS population, populations.t AS population_loaded_at
  FROM (
    SELECT country, region, city, latitude, longitude,
           max({'t': loaded_at, 'v': accent_city}) FILTER (WHERE accent_city IS NOT NULL) AS accents,
           max({'t': loaded_at, 'v': population}) FILTER (WHERE population >= 0) AS populations
    FROM (
      SELECT file_name, line_no, line, min(loaded_at) AS loaded_at, accent_city, region, city,
             lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country, population,
             latitude + 0.0 AS latitude, longitude + 0.0 AS longitude
      FROM cities_full GROUP BY ALL
    )
    WHERE country <> '' AND region <> '' AND city <> '' AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
  )
)"""


def distance_sql(a: str, b: str) -> str:
    """Great-circle distance in km between two rows with latitude and longitude."""
    lat, lon = [f"sin(radians({b}.{c} - {a}.{c}) / 2)" for c in ("latitude", "longitude")]
    return (f"round(12742.0 * asin(least(sqrt({lat} * {lat} + cos(radians({a}.latitude)) "
            f"* cos(radians({b}.latitude)) * {lon} * {lon}), 1.0)), 9)")


ELEVATION_CTE = f"""
dem_parts AS (
  SELECT tile, file_name, line_no, line, string_split(line, ',') AS p FROM dem_lines
),
elevation_full AS (
  SELECT tile, file_name, line_no, line,
         {double_sql('p[1]')} AS latitude,
         {double_sql('p[2]')} AS longitude,
         {double_sql('p[3]')} AS height
  FROM dem_parts
),
elevation AS (SELECT latitude, longitude, height FROM elevation_full),
valid_elevation AS (
  SELECT * FROM elevation
  WHERE height IS NOT NULL AND latitude > -90 AND latitude < 90
    AND longitude > -180 AND longitude < 180
)"""

CURRENT_CELLS_CTE = """
current_cells AS (
  SELECT table_name, row_key, family, qualifier,
         arg_max(value, written_at) AS value, max(written_at) AS written_at
  FROM layer_cells GROUP BY table_name, row_key, family, qualifier
)"""

# Timestamps are returned as UTC wall-clock times without a zone.
CURRENT_CELLS_SELECT = """
SELECT table_name, row_key, family, qualifier, value,
       timezone('UTC', written_at) AS written_at
FROM current_cells"""

# The bucket of F1 for a non-negative population p and a fragment count.
def bucket_sql(p: str, fragments: int) -> str:
    width = f"(CAST(pow(10, length(CAST({p} AS VARCHAR))) AS HUGEINT) // {fragments})"
    return f"CAST(CASE WHEN {width} = 0 THEN 0 ELSE {p} - {p} % {width} END AS BIGINT)"


def width_sql(p: str, fragments: int) -> str:
    return f"CAST(CAST(pow(10, length(CAST({p} AS VARCHAR))) AS HUGEINT) // {fragments} AS BIGINT)"


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


def class_sql(value: str, maximum: str, classes: int = 5) -> str:
    """The equal-width colour class of a value, from zero to the maximum."""
    w = f"(CAST({maximum} AS DOUBLE) / {classes})"
    whens = " ".join(f"WHEN {value} < {w} * {i} THEN {i}" for i in range(1, classes))
    return f"CAST(CASE {whens} ELSE {classes} END AS INTEGER)"


def colour_sql(klass: str) -> str:
    """The colour of a class 1 to 5."""
    return f"[{', '.join(repr(c) for c in PALETTE)}][{klass}]"
