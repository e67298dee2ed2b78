"""City queries: typing, validity, profiling counters, country totals,
place deduplication, histograms and top-K, and the jobs writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import approx, ingest, ranking, stats
from geoheat.plans.sql import CITIES_CTE, bucket_sql, width_sql, with_ctes
from geoheat.schemas import CITY_COLUMNS
from geoheat.session import ensure_checkpoint_dir, new_run_dir, output_root
from geoheat.sinks.files import write_table, write_text
from geoheat.sources import tables

HISTOGRAM_FRAGMENTS = 10
BUCKET_FRAGMENTS = 20
TOP_K = 10
# Fields the three profile counters look at.
COUNTED = ("country", "city", "accent_city", "population")


def city_rows(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Typed city rows of a data folder, with the named columns or all seven."""
    return ingest.load_cities(tables.city_lines(spark, root), columns=columns or CITY_COLUMNS)


def valid_city_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid city rows of a data folder."""
    return ingest.valid_cities(city_rows(spark, root))


def _data_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.drop_header(tables.city_lines(spark, root))


# --- typing and validity -------------------------------------------------

def load_cities(spark: SparkSession, root: str) -> DataFrame:
    """Typed city rows; header lines dropped, unreadable values NULL."""
    return city_rows(spark, root)


LOAD_CITIES_SQL = with_ctes(CITIES_CTE, body="SELECT * FROM cities")


def valid_cities(spark: SparkSession, root: str) -> DataFrame:
    """City rows fit for the map layers."""
    return valid_city_rows(spark, root)


VALID_CITIES_SQL = with_ctes(CITIES_CTE, body="SELECT * FROM valid_cities")


def city_data_lines(spark: SparkSession, root: str) -> DataFrame:
    """City lines without header lines, all columns unchanged."""
    return _data_lines(spark, root)


CITY_DATA_LINES_SQL = """
SELECT file_name, line_no, line, timezone('UTC', loaded_at) AS loaded_at FROM city_lines
WHERE string_split(line, ',')[5] IS DISTINCT FROM 'Population'"""


def populated_cities(spark: SparkSession, root: str) -> DataFrame:
    """City rows with a readable population."""
    return ingest.with_population(city_rows(spark, root))


POPULATED_CITIES_SQL = with_ctes(CITIES_CTE, body="SELECT * FROM cities WHERE population IS NOT NULL")


def city_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every data line the map layers reject, with the first rule it breaks;
    the rows are also written as a quarantine table in a new folder."""
    rejects = reject_city_lines(tables.city_lines(spark, root))
    path = new_run_dir(output_root(spark), "cities_rejected")
    write_table(rejects, path)
    return tables.read_stored(spark, path)


def reject_city_lines(lines: DataFrame) -> DataFrame:
    cities = ingest.load_cities(lines, keep=("file_name", "line_no", "line"))
    return ingest.city_rejects(cities).select("file_name", "line_no", "line", "reason")


CITY_LINE_REJECTS_SQL = with_ctes(CITIES_CTE, body="""
SELECT file_name, line_no, line,
  CASE WHEN population IS NULL OR population = -1 THEN 'population'
       WHEN country IS NULL THEN 'country'
       WHEN region IS NULL THEN 'region'
       WHEN city IS NULL THEN 'city'
       WHEN latitude IS NULL OR NOT (latitude > -91 AND latitude < 91) THEN 'latitude'
       ELSE 'longitude' END AS reason
FROM cities_full
WHERE NOT coalesce(population IS NOT NULL AND population <> -1 AND country IS NOT NULL
  AND region IS NOT NULL AND city IS NOT NULL AND latitude > -91 AND latitude < 91
  AND longitude > -181 AND longitude < 181, false)""")


# --- profiling -------------------------------------------------------------

def city_counters(spark: SparkSession, root: str) -> DataFrame:
    """Rows with country, city and display name; rows with a population; total."""
    return stats.city_counters(city_rows(spark, root, *COUNTED))


CITY_COUNTERS_SQL = with_ctes(CITIES_CTE, body="""
SELECT CAST(count(*) FILTER (WHERE country IS NOT NULL AND city IS NOT NULL
                             AND accent_city IS NOT NULL) AS BIGINT) AS nb_cities,
       CAST(count(population) AS BIGINT) AS nb_pop,
       CAST(coalesce(sum(population), 0) AS BIGINT) AS total_pop
FROM cities""")


def city_ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    """Data lines, lines giving a population text, sum of the readable ones."""
    return stats.ingest_counters(_data_lines(spark, root))


CITY_INGEST_COUNTERS_SQL = with_ctes(CITIES_CTE, body=r"""
, t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM city_parts WHERE p[5] IS DISTINCT FROM 'Population'
), g AS (
  SELECT coalesce(len(f) >= 7 AND f[5] <> '', false) AS given, f[5] AS pop_text FROM t
)
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE given) AS BIGINT) AS n_given,
       CAST(coalesce(sum(CASE WHEN given AND regexp_full_match(pop_text, '\s*[+-]?[0-9]+\s*')
            THEN try_cast(regexp_replace(pop_text, '^\s+|\s+$', '', 'g') AS BIGINT) END), 0)
            AS BIGINT) AS sum_values
FROM g""")


def city_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines carrying population text, written sorted as text to a
    new folder; the three city counters are stored in a table beside it."""
    out = new_run_dir(output_root(spark), "city_profile")
    distinct, _ = profile_cities(tables.city_lines(spark, root), out)
    return distinct


def profile_cities(lines: DataFrame, out: str) -> tuple[DataFrame, dict]:
    """Write the distinct populated lines sorted by text, refusing an
    existing folder; return those lines and nb_cities, nb_pop, total_pop.

    The counters are also stored as the one-row table ``<out>-counters``. They
    come from an aggregate of their own: values observed during the scan would
    count a task twice that runs again after its executor is lost.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    distinct = stats.distinct_populated_lines(ingest.drop_header(lines)).checkpoint(eager=True)
    write_text(distinct.orderBy("line"), out, columns=["line"])
    write_table(stats.city_counters(ingest.load_cities(lines, columns=COUNTED)), f"{out}-counters")
    return distinct, tables.read_stored(spark, f"{out}-counters").first().asDict()


CITY_PROFILE_SQL = """
SELECT DISTINCT line FROM city_lines
WHERE string_split(line, ',')[5] IS DISTINCT FROM 'Population'
  AND coalesce(string_split(line, ',')[5] <> '', false)"""


def city_field_split(spark: SparkSession, root: str) -> DataFrame:
    """Fields of every city line, header and repeats included, also written
    once per line as tab-separated text to a new folder."""
    split = ingest.split_fields(tables.city_lines(spark, root)).select(
        "file_name", "line_no", "fields", "n_fields")
    out = new_run_dir(output_root(spark), "city_field_split")
    write_fields(split, out)
    return split


def write_fields(split: DataFrame, out: str) -> None:
    """Write file name, line number and each field, tab-separated, one line per input line."""
    write_text(split, out, columns=["file_name", "line_no", F.array_join("fields", "\t")])


def city_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per field of every city line, with its 1-based position."""
    return ingest.explode_tokens(ingest.split_fields(tables.city_lines(spark, root)))


CITY_TOKENS_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM city_lines
)
SELECT file_name, line_no, CAST(i AS INTEGER) AS position, f[i] AS token
FROM t, range(1, len(f) + 1) AS r(i)"""


def repeated_city_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines occurring more than once, with their number of rows."""
    from geoheat.operators.quality import repeated_lines
    return repeated_lines(_data_lines(spark, root).select("line"))


REPEATED_CITY_LINES_SQL = """
SELECT line, count(*) AS n FROM city_lines
WHERE string_split(line, ',')[5] IS DISTINCT FROM 'Population' AND line <> ''
GROUP BY line HAVING count(*) >= 2"""


# --- country totals ----------------------------------------------------------

def cities_by_country(spark: SparkSession, root: str) -> DataFrame:
    """City rows per exact country text, among rows naming a country and a city."""
    return stats.cities_by_country(city_rows(spark, root, "country", "city"))


CITIES_BY_COUNTRY_SQL = with_ctes(CITIES_CTE, body="""
SELECT country, count(*) AS n FROM cities
WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY country""")


def population_by_country(spark: SparkSession, root: str) -> DataFrame:
    """64-bit population total per exact country text, over every row giving one."""
    return stats.population_by_country(city_rows(spark, root, "country", "population"))


POPULATION_BY_COUNTRY_SQL = with_ctes(CITIES_CTE, body="""
SELECT country, CAST(sum(population) AS BIGINT) AS population FROM cities
WHERE country IS NOT NULL AND population IS NOT NULL GROUP BY country""")


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Named city rows and total population per country, side by side."""
    return stats.country_totals(city_rows(spark, root, "country", "city", "population"))


COUNTRY_TOTALS_SQL = with_ctes(CITIES_CTE, body="""
SELECT country, CAST(count(city) AS BIGINT) AS n_cities,
       CAST(sum(population) AS BIGINT) AS population
FROM cities WHERE country IS NOT NULL AND (city IS NOT NULL OR population IS NOT NULL)
GROUP BY country""")


def mean_population_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows, population total and mean city population per country."""
    return stats.mean_population_by_country(valid_city_rows(spark, root))


MEAN_POPULATION_BY_COUNTRY_SQL = with_ctes(CITIES_CTE, body="""
SELECT country, count(*) AS n, CAST(sum(population) AS BIGINT) AS population_sum,
       CAST(sum(population) AS DOUBLE) / count(*) AS mean_population
FROM valid_cities GROUP BY country""")


def country_validity(spark: SparkSession, root: str) -> DataFrame:
    """Per country: rows, rows with a population, rows reaching the map
    layers and their share; shows where the map thins out."""
    return stats.country_validity(ingest.flag_valid_cities(city_rows(spark, root)))


COUNTRY_VALIDITY_SQL = with_ctes(CITIES_CTE, body="""
, f AS (
  SELECT country, population,
         coalesce(population IS NOT NULL AND population <> -1 AND country IS NOT NULL
                  AND region IS NOT NULL AND city IS NOT NULL AND latitude > -91
                  AND latitude < 91 AND longitude > -181 AND longitude < 181, false) AS valid
  FROM cities
)
SELECT country, count(*) AS n_rows, count(population) AS n_with_population,
       count(*) FILTER (WHERE valid) AS n_valid,
       CAST(count(*) FILTER (WHERE valid) AS DOUBLE) / count(*) AS valid_share
FROM f GROUP BY country""")


# --- places and histograms -----------------------------------------------------

def max_population_by_place(spark: SparkSession, root: str) -> DataFrame:
    """One row per place (name and position) with its largest population, floored at 0."""
    return stats.max_population_by_place(city_rows(spark, root, *stats.PLACE, "population"))


MAX_POPULATION_BY_PLACE_SQL = with_ctes(CITIES_CTE, body="""
SELECT city, latitude, longitude, CAST(greatest(max(population), 0) AS BIGINT) AS population
FROM cities WHERE population IS NOT NULL AND longitude IS NOT NULL
GROUP BY city, latitude, longitude""")


def places_with_several_populations(spark: SparkSession, root: str) -> DataFrame:
    """Places seen with two or more population values, with their spread."""
    return stats.places_with_several_populations(
        city_rows(spark, root, *stats.PLACE, "population"))


PLACES_WITH_SEVERAL_POPULATIONS_SQL = with_ctes(CITIES_CTE, body="""
SELECT city, latitude, longitude, count(DISTINCT population) AS n_values,
       min(population) AS min_population, max(population) AS max_population,
       count(*) AS n_rows
FROM cities WHERE population IS NOT NULL AND longitude IS NOT NULL
GROUP BY city, latitude, longitude HAVING count(DISTINCT population) >= 2""")


def population_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Log-scale histogram of all city rows, ten fragments, no deduplication."""
    return stats.population_histogram(city_rows(spark, root, "population"), HISTOGRAM_FRAGMENTS)


def _histogram_sql(source: str, fragments: int) -> str:
    return f"""
, b AS (
  SELECT population AS p, {bucket_sql('population', fragments)} AS bucket
  FROM {source} WHERE population >= 0
)
SELECT bucket, count(*) AS n, CAST(sum(p) // count(*) AS BIGINT) AS avg_population,
       max(p) AS max_population, min(p) AS min_population
FROM b GROUP BY bucket"""


POPULATION_HISTOGRAM_SQL = with_ctes(
    CITIES_CTE, body=_histogram_sql("cities", HISTOGRAM_FRAGMENTS))


def population_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Width and bucket of every distinct population for twenty fragments."""
    return stats.population_buckets(city_rows(spark, root, "population"), BUCKET_FRAGMENTS)


POPULATION_BUCKETS_SQL = with_ctes(CITIES_CTE, body=f"""
SELECT population, {width_sql('population', BUCKET_FRAGMENTS)} AS width,
       {bucket_sql('population', BUCKET_FRAGMENTS)} AS bucket
FROM (SELECT DISTINCT population FROM cities WHERE population >= 0)""")


def sort_by_key_text(spark: SparkSession, root: str) -> DataFrame:
    """Position of each histogram bucket when buckets are sorted as text."""
    buckets = population_histogram(spark, root).select("bucket")
    return ranking.key_text_positions(buckets, "bucket")


SORT_BY_KEY_TEXT_SQL = with_ctes(CITIES_CTE, body=f"""
, h AS (
  SELECT DISTINCT {bucket_sql('population', HISTOGRAM_FRAGMENTS)} AS bucket
  FROM cities WHERE population >= 0
)
SELECT bucket, CAST(row_number() OVER (ORDER BY CAST(bucket AS VARCHAR) COLLATE C) - 1 AS INTEGER)
       AS position
FROM h""")


def deduplicated_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Places with their largest population, then the histogram of places;
    written as tab-separated text ordered by bucket text, one heading line."""
    ensure_checkpoint_dir(spark)
    histogram = stats.deduplicated_histogram(
        city_rows(spark, root, *stats.PLACE, "population"), HISTOGRAM_FRAGMENTS).checkpoint(eager=True)
    out = new_run_dir(output_root(spark), "deduplicated_histogram")
    write_histogram(histogram, out)
    return histogram


def write_histogram(histogram: DataFrame, out: str) -> None:
    """Tab-separated lines, bucket first, ordered by the bucket's text.

    A histogram has at most 19 * fragments + 1 buckets, so it is written as
    one file with one heading line.
    """
    cols = ["bucket", "n", "avg_population", "max_population", "min_population"]
    write_text(ranking.sort_by_key_text(histogram, "bucket"), out, columns=cols, sep="\t",
               heading="\t".join(cols), single_file=True)


DEDUPLICATED_HISTOGRAM_SQL = with_ctes(CITIES_CTE, body=f"""
, places AS (
  SELECT greatest(max(population), 0) AS population FROM cities
  WHERE population IS NOT NULL AND longitude IS NOT NULL GROUP BY city, latitude, longitude
)""" + _histogram_sql("places", HISTOGRAM_FRAGMENTS))


# --- top-K -------------------------------------------------------------------

def top_k_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest distinct populations with the greatest display name,
    ascending; also written as 'population,accent_city' lines to a new folder."""
    ensure_checkpoint_dir(spark)
    top = ranking.top_k_cities(city_rows(spark, root, "population", "accent_city"), TOP_K)
    top = top.checkpoint(eager=True)
    out = new_run_dir(output_root(spark), "top_k_cities")
    write_top_k(top, out)
    return top


def write_top_k(top: DataFrame, out: str) -> None:
    """K lines 'population,accent_city' in ascending order, in one file;
    fails when the folder exists."""
    write_text(top, out, columns=["population", "accent_city"], sep=",", single_file=True)


TOP_K_CITIES_SQL = with_ctes(CITIES_CTE, body=f"""
SELECT population, max(accent_city COLLATE C) AS accent_city FROM cities
WHERE population IS NOT NULL GROUP BY population ORDER BY population DESC LIMIT {TOP_K}""")


def top_k_city_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows with the largest populations, ties kept as rows."""
    return ranking.top_k_cities(city_rows(spark, root, "population", "accent_city"), TOP_K,
                                ties="rows")


TOP_K_CITY_ROWS_SQL = with_ctes(CITIES_CTE, body=f"""
SELECT population, accent_city FROM cities WHERE population IS NOT NULL
ORDER BY population DESC, accent_city COLLATE C DESC NULLS LAST LIMIT {TOP_K}""")


# --- approximate -----------------------------------------------------------------

def approx_cities_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct city names per country (HyperLogLog++, 1% RSD)."""
    return approx.approx_distinct_per_key(
        city_rows(spark, root, "country", "city"), "country", "city").withColumnRenamed("n", "n_cities")


def approx_population_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate population deciles of the valid cities."""
    return approx.approx_quantiles(valid_city_rows(spark, root).select("population"), "population")
