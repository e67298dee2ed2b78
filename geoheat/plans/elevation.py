"""Elevation queries: typing, validity, grids, the zoom pyramid and box
queries, and the job that stores the pyramid."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import approx, grid, ingest, quality, ranking
from geoheat.operators.cells import to_cells
from geoheat.plans.sql import ELEVATION_CTE, with_ctes
from geoheat.schemas import GRID_FAMILY, HEIGHT_QUALIFIER, ZOOM_1
from geoheat.session import ensure_checkpoint_dir, new_run_dir, output_root
from geoheat.sinks.files import write_table
from geoheat.sources import tables

# The box of points_within_box.
EXAMPLE_BOX = (0.0, 45.0, 0.0, 90.0)


def _points(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_elevation(tables.dem_lines(spark, root))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ingest.valid_elevation(_points(spark, root))


def load_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Typed elevation points; unreadable values NULL."""
    return _points(spark, root)


LOAD_ELEVATION_SQL = with_ctes(ELEVATION_CTE, body="SELECT * FROM elevation")


def valid_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Points with a height strictly inside the globe."""
    return _valid(spark, root)


VALID_ELEVATION_SQL = with_ctes(ELEVATION_CTE, body="SELECT * FROM valid_elevation")


def elevation_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every elevation line the grids reject, with the first rule it breaks;
    also written as a quarantine table in a new folder."""
    rejects = reject_elevation_lines(tables.dem_lines(spark, root))
    path = new_run_dir(output_root(spark), "elevation_rejected")
    write_table(rejects, path)
    return tables.read_stored(spark, path)


def reject_elevation_lines(lines: DataFrame) -> DataFrame:
    points = ingest.load_elevation(lines, keep=("tile", "file_name", "line_no", "line"))
    return ingest.elevation_rejects(points).select("tile", "file_name", "line_no", "line", "reason")


ELEVATION_LINE_REJECTS_SQL = with_ctes(ELEVATION_CTE, body="""
SELECT tile, file_name, line_no, line,
  CASE WHEN height IS NULL THEN 'height'
       WHEN latitude IS NULL OR NOT (latitude > -90 AND latitude < 90) THEN 'latitude'
       ELSE 'longitude' END AS reason
FROM elevation_full
WHERE NOT coalesce(height IS NOT NULL AND latitude > -90 AND latitude < 90
                   AND longitude > -180 AND longitude < 180, false)""")


def tile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tile: lines, kept points, missing heights, kept height range."""
    return quality.tile_profile(ingest.load_elevation(tables.dem_lines(spark, root), keep=("tile",)))


TILE_PROFILE_SQL = with_ctes(ELEVATION_CTE, body="""
, f AS (
  SELECT tile, height, coalesce(height IS NOT NULL AND latitude > -90 AND latitude < 90
         AND longitude > -180 AND longitude < 180, false) AS kept
  FROM elevation_full
)
SELECT tile, count(*) AS n_lines, count(*) FILTER (WHERE kept) AS n_valid,
       count(*) FILTER (WHERE height IS NULL) AS n_no_height,
       min(height) FILTER (WHERE kept) AS height_min, max(height) FILTER (WHERE kept) AS height_max
FROM f GROUP BY tile""")


HEIGHT_BAND_METRES = 100.0


def tile_height_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per tile, kept points in 100 m height bands."""
    points = ingest.load_elevation(tables.dem_lines(spark, root), keep=("tile",))
    return quality.height_bands(points, HEIGHT_BAND_METRES)

TILE_HEIGHT_BANDS_SQL = with_ctes(ELEVATION_CTE, body="""
SELECT tile, CAST(floor(height / 100.0) * 100.0 AS DOUBLE) AS band_min, count(*) AS n
FROM elevation_full
WHERE height IS NOT NULL AND latitude > -90 AND latitude < 90
  AND longitude > -180 AND longitude < 180
GROUP BY tile, band_min""")


# --- the grid ------------------------------------------------------------------

_Z1 = ZOOM_1


def _cell_sql(lat: str = "latitude", lon: str = "longitude") -> str:
    return (f"least(CAST(floor(({lat} + 90) / {_Z1.lat_step}) AS INTEGER), {_Z1.n_rows - 1}) "
            f"AS cell_row, least(CAST(floor(({lon} + 180) / {_Z1.lon_step}) AS INTEGER), "
            f"{_Z1.n_cols - 1}) AS cell_col")


def assign_cell(spark: SparkSession, root: str) -> DataFrame:
    """Each valid point with its zoom-1 cell and the cell's centre."""
    return grid.assign_cell(_valid(spark, root), ZOOM_1)


ASSIGN_CELL_SQL = with_ctes(ELEVATION_CTE, body=f"""
, c AS (SELECT latitude, longitude, height, {_cell_sql()} FROM valid_elevation)
SELECT *, -90 + (cell_row + 0.5) * {_Z1.lat_step} AS cell_lat,
       -180 + (cell_col + 0.5) * {_Z1.lon_step} AS cell_lon FROM c""")


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of every zoom level with its bounds."""
    return grid.grid_cells(tables.zoom_levels(spark, root))


GRID_CELLS_SQL = """
SELECT zoom, CAST(i // n_cols AS INTEGER) AS cell_row, CAST(i % n_cols AS INTEGER) AS cell_col,
       -90 + (i // n_cols) * lat_step AS lat_min, -90 + (i // n_cols) * lat_step + lat_step AS lat_max,
       -180 + (i % n_cols) * lon_step AS lon_min, -180 + (i % n_cols) * lon_step + lon_step AS lon_max
FROM zoom_levels, range(0, n_rows * n_cols) AS r(i)"""


def grid_sum(spark: SparkSession, root: str) -> DataFrame:
    """Height sum per non-empty zoom-1 cell at its centre."""
    return grid.grid_sum(_valid(spark, root), ZOOM_1)


GRID_SUM_SQL = with_ctes(ELEVATION_CTE, body=f"""
, c AS (SELECT height, {_cell_sql()} FROM valid_elevation)
SELECT cell_row, cell_col, -90 + (cell_row + 0.5) * {_Z1.lat_step} AS latitude,
       -180 + (cell_col + 0.5) * {_Z1.lon_step} AS longitude, sum(height) AS height_sum
FROM c GROUP BY cell_row, cell_col""")


def grid_mean(spark: SparkSession, root: str) -> DataFrame:
    """Point count and mean height per non-empty zoom-1 cell."""
    return grid.grid_mean(_valid(spark, root), ZOOM_1)


GRID_MEAN_SQL = with_ctes(ELEVATION_CTE, body=f"""
, c AS (SELECT height, {_cell_sql()} FROM valid_elevation)
SELECT cell_row, cell_col, -90 + (cell_row + 0.5) * {_Z1.lat_step} AS latitude,
       -180 + (cell_col + 0.5) * {_Z1.lon_step} AS longitude, count(*) AS n,
       avg(height) AS height_mean
FROM c GROUP BY cell_row, cell_col""")


def _pyramid_rows(spark: SparkSession, root: str) -> DataFrame:
    zooms = tables.zoom_list(tables.zoom_levels(spark, root))
    return grid.pyramid(_valid(spark, root), zooms)


def elevation_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the pyramid, one table per zoom; return it as stored."""
    return build_pyramid(tables.dem_lines(spark, root), tables.zoom_levels(spark, root),
                         new_run_dir(output_root(spark), "elevation_pyramid"))


ELEVATION_PYRAMID_SQL = with_ctes(ELEVATION_CTE, body="""
, c AS (
  SELECT z.zoom, z.lat_step, z.lon_step, height,
         least(CAST(floor((latitude + 90) / z.lat_step) AS INTEGER), z.n_rows - 1) AS cell_row,
         least(CAST(floor((longitude + 180) / z.lon_step) AS INTEGER), z.n_cols - 1) AS cell_col
  FROM valid_elevation CROSS JOIN zoom_levels z
)
SELECT zoom, cell_row, cell_col, -90 + (cell_row + 0.5) * lat_step AS latitude,
       -180 + (cell_col + 0.5) * lon_step AS longitude, sum(height) AS height_sum,
       count(*) AS n, avg(height) AS height_mean
FROM c GROUP BY zoom, cell_row, cell_col, lat_step, lon_step""")


def build_pyramid(lines: DataFrame, zoom_table: DataFrame, out: str) -> DataFrame:
    """The elevation build, writing under ``out``:

    * one table per zoom, named as in the zoom table, replaced as a whole;
    * ``grid_cells``: every zoom table as cells with qualifiers latitude,
      longitude and hauteur (the height sum), keyed ROW0, ROW1, ... in
      (cell_row, cell_col) order within each table, partitioned by
      table_name.

    Points are parsed and aggregated once at the finest zoom; coarser zooms
    roll up from those cells. Returns every zoom as stored.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    zooms = tables.zoom_list(zoom_table)
    points = ingest.valid_elevation(ingest.load_elevation(lines))
    rows = grid.pyramid(points, zooms).checkpoint(eager=True)
    for z in zooms:
        write_table(rows.where(F.col("zoom") == z.zoom).drop("zoom"), f"{out}/{z.table_name}")
    names = F.create_map(*[F.lit(x) for z in zooms for x in (z.zoom, z.table_name)])
    keyed = ranking.number_rows(rows, ["cell_row", "cell_col"], partition_by=["zoom"],
                                max_groups=len(zooms))
    keyed = keyed.withColumn("row_key", F.concat(F.lit("ROW"), F.col("ordinal").cast("string")))
    cells = to_cells(keyed.withColumn("table_name", names[F.col("zoom")]), GRID_FAMILY, {
        "latitude": ("latitude", "double"), "longitude": ("longitude", "double"),
        HEIGHT_QUALIFIER: ("height_sum", "double")}, keep=("table_name",))
    written_at = F.lit(datetime.datetime.now(datetime.timezone.utc)).cast("timestamp")
    write_table(cells.withColumn("written_at", written_at), f"{out}/grid_cells",
                partition_by=["table_name"])
    return stored_pyramid(spark, zooms, out)


def stored_pyramid(spark: SparkSession, zooms, out: str) -> DataFrame:
    parts = [tables.read_stored(spark, f"{out}/{z.table_name}").select(
        F.lit(z.zoom).cast("int").alias("zoom"), "cell_row", "cell_col", "latitude", "longitude",
        "height_sum", "n", "height_mean") for z in zooms]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def zoom_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cells, points and height per zoom; n and height_sum agree across zooms."""
    return grid.zoom_totals(_pyramid_rows(spark, root), tables.zoom_levels(spark, root))


ZOOM_TOTALS_SQL = with_ctes(ELEVATION_CTE, body="""
, c AS (
  SELECT z.zoom, height,
         least(CAST(floor((latitude + 90) / z.lat_step) AS INTEGER), z.n_rows - 1) AS cell_row,
         least(CAST(floor((longitude + 180) / z.lon_step) AS INTEGER), z.n_cols - 1) AS cell_col
  FROM valid_elevation CROSS JOIN zoom_levels z
), p AS (
  SELECT zoom, cell_row, cell_col, count(*) AS n, sum(height) AS height_sum
  FROM c GROUP BY zoom, cell_row, cell_col
)
SELECT z.zoom, count(p.zoom) AS n_cells, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n,
       coalesce(sum(p.height_sum), 0.0) AS height_sum
FROM zoom_levels z LEFT JOIN p ON p.zoom = z.zoom GROUP BY z.zoom""")


# --- boxes -----------------------------------------------------------------------

def points_within_box(spark: SparkSession, root: str) -> DataFrame:
    """Valid points strictly inside latitude 0..45 and longitude 0..90."""
    return grid.within_box(_valid(spark, root), *EXAMPLE_BOX)


POINTS_WITHIN_BOX_SQL = with_ctes(ELEVATION_CTE, body="""
SELECT * FROM valid_elevation
WHERE latitude > 0.0 AND latitude < 45.0 AND longitude > 0.0 AND longitude < 90.0""")


def points_in_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every (survey box, valid point) with the point strictly inside."""
    return grid.points_in_boxes(_valid(spark, root), tables.survey_boxes(spark, root))


POINTS_IN_BOXES_SQL = with_ctes(ELEVATION_CTE, body="""
SELECT b.box_id, p.latitude, p.longitude, p.height
FROM valid_elevation p JOIN survey_boxes b
  ON p.latitude > b.lat_min AND p.latitude < b.lat_max
 AND p.longitude > b.lon_min AND p.longitude < b.lon_max""")


def box_height_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per survey box: points inside and their height statistics."""
    return grid.box_height_summary(_valid(spark, root), tables.survey_boxes(spark, root))


BOX_HEIGHT_SUMMARY_SQL = with_ctes(ELEVATION_CTE, body="""
, pairs AS (
  SELECT b.box_id, p.height
  FROM valid_elevation p JOIN survey_boxes b
    ON p.latitude > b.lat_min AND p.latitude < b.lat_max
   AND p.longitude > b.lon_min AND p.longitude < b.lon_max
)
SELECT b.box_id, count(pairs.box_id) AS n, sum(pairs.height) AS height_sum,
       min(pairs.height) AS height_min, max(pairs.height) AS height_max,
       avg(pairs.height) AS height_mean
FROM survey_boxes b LEFT JOIN pairs ON pairs.box_id = b.box_id
WHERE b.lat_min IS NOT NULL AND b.lat_max IS NOT NULL AND b.lon_min IS NOT NULL
  AND b.lon_max IS NOT NULL
GROUP BY b.box_id""")


# --- quality and approximate -------------------------------------------------------------

def reloaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of either line table whose line numbers occur on several rows."""
    cols = ["file_name", "line_no", "loaded_at"]
    lines = (tables.city_lines(spark, root).select(F.lit("city_lines").alias("source"), *cols)
             .unionByName(tables.dem_lines(spark, root).select(
                 F.lit("dem_lines").alias("source"), *cols)))
    return quality.reloaded_files(lines)


RELOADED_FILES_SQL = """
WITH l AS (
  SELECT 'city_lines' AS source, file_name, line_no, loaded_at FROM city_lines
  UNION ALL SELECT 'dem_lines', file_name, line_no, loaded_at FROM dem_lines
)
SELECT source, file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM l GROUP BY source, file_name HAVING count(*) > count(DISTINCT line_no)"""


def approx_grid_height_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact point count and approximate median height per zoom-1 cell."""
    cells = grid.assign_cell(_valid(spark, root), ZOOM_1)
    return approx.approx_median_per_key(cells, ["cell_row", "cell_col"], "height")
