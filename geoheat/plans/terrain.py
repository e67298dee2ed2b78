"""Queries over the height map: a grid without holes and its contour lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.numbers import cell_centre
from geoheat.operators import contours, grid, heights, ingest
from geoheat.plans.sql import ELEVATION_CTE, with_ctes
from geoheat.sources import tables


def filled_heights(spark: SparkSession, root: str) -> DataFrame:
    """The mean height of every cell of the finest zoom; where it was never measured,
    that of the finest zoom whose cell around it was."""
    zooms = tables.zoom_list(tables.zoom_levels(spark, root))
    points = heights.measured(ingest.valid_elevation(
        ingest.load_elevation(tables.dem_lines(spark, root))))
    fine = grid.split_zooms(zooms)[0]
    cells = grid.grid_cells(tables.zoom_levels(spark, root).where(F.col("zoom") == fine.zoom))
    cells = cells.select(
        "cell_row", "cell_col",
        cell_centre(F.col("cell_row"), grid.LAT_ORIGIN, fine.lat_step).alias("latitude"),
        cell_centre(F.col("cell_col"), grid.LON_ORIGIN, fine.lon_step).alias("longitude"))
    pyramid = grid.pyramid(points, zooms)
    return heights.filled_grid(cells, pyramid, zooms)


FILLED_HEIGHTS_SQL = with_ctes(ELEVATION_CTE, body="""
, means AS (
  SELECT zoom, least(CAST(floor((latitude + 90) / lat_step) AS INTEGER), n_rows - 1) AS cell_row,
         least(CAST(floor((longitude + 180) / lon_step) AS INTEGER), n_cols - 1) AS cell_col,
         avg(height) AS height
  FROM valid_elevation CROSS JOIN zoom_levels WHERE height <> -32768 GROUP BY ALL
)
SELECT r.cell_row, c.cell_col, -90 + (r.cell_row + 0.5) * 1.40625 AS latitude,
       -180 + (c.cell_col + 0.5) * 2.8125 AS longitude,
       coalesce(a.height, b.height, d.height) AS height,
       coalesce(a.zoom, b.zoom, d.zoom) AS source_zoom
FROM (SELECT CAST(range AS INTEGER) AS cell_row FROM range(128)) r
CROSS JOIN (SELECT CAST(range AS INTEGER) AS cell_col FROM range(128)) c
LEFT JOIN means a ON a.zoom = 1 AND a.cell_row = r.cell_row AND a.cell_col = c.cell_col
LEFT JOIN means b ON b.zoom = 2 AND b.cell_row = r.cell_row // 2 AND b.cell_col = c.cell_col // 2
LEFT JOIN means d ON d.zoom = 3 AND d.cell_row = r.cell_row // 4 AND d.cell_col = c.cell_col // 4""")


def height_contours(spark: SparkSession, root: str) -> DataFrame:
    """Contour lines every 500 m of the height map without holes, as ordered points."""
    zooms = tables.zoom_list(tables.zoom_levels(spark, root))
    cells = filled_heights(spark, root)
    return contours.height_contours(cells, grid.split_zooms(zooms)[0])
