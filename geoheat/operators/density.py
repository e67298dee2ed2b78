"""Population density on the map's grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.numbers import cell_centre, cell_index
from geoheat.functions.sphere import EARTH_KM
from geoheat.operators.grid import LAT_ORIGIN, LON_ORIGIN
from geoheat.schemas import Zoom

# Share of a cell's population that goes to the cell 0 or 1 rows and 0 or 1 columns away.
SHARES = {(0, 0): 1 / 4, (0, 1): 1 / 8, (1, 0): 1 / 8, (1, 1): 1 / 16}


def population_density(places: DataFrame, zooms: Sequence[Zoom]) -> DataFrame:
    """People per square kilometre in every cell that receives any, at every zoom.

    A cell keeps a quarter of its population; the rest is spread over the eight
    cells around it, so that places near a cell's edge count on both sides. The
    first and last columns are neighbours; what would fall beyond the first or
    last row stays in that row. Places without a population above 0 don't count.

    Places are summed per cell before their population is spread.
    """
    cells = F.array(*[F.struct(
        F.lit(z.zoom).cast("int").alias("zoom"), F.lit(z.lat_step).alias("lat_step"),
        F.lit(z.lon_step).alias("lon_step"), F.lit(z.n_rows).alias("n_rows"),
        F.lit(z.n_cols).alias("n_cols"),
        cell_index(F.col("latitude"), LAT_ORIGIN, z.lat_step, z.n_rows).alias("row"),
        cell_index(F.col("longitude"), LON_ORIGIN, z.lon_step, z.n_cols).alias("col"))
        for z in zooms])
    zoom = ["zoom", "lat_step", "lon_step"]
    totals = (places.where("population > 0").select("population", F.explode(cells).alias("c"))
              .groupBy("c").agg(F.sum(F.col("population").cast("double")).alias("total")))
    shares = F.array(*[F.struct(F.lit(r).alias("down"), F.lit(c).alias("right"),
                                F.lit(SHARES[abs(r), abs(c)]).alias("share"))
                       for r in (-1, 0, 1) for c in (-1, 0, 1)])
    row = F.greatest(F.least(F.col("row") + F.col("down"), F.col("n_rows") - 1), F.lit(0))
    spread = (totals.select("c.*", "total", F.explode(shares).alias("s")).select("*", "s.*")
              .groupBy(*zoom, row.alias("cell_row"),
                       F.pmod(F.col("col") + F.col("right"), F.col("n_cols")).alias("cell_col"))
              .agg(F.sum(F.col("total") * F.col("share")).alias("population")))
    south = F.radians(F.lit(LAT_ORIGIN) + F.col("cell_row") * F.col("lat_step"))
    north = F.radians(F.lit(LAT_ORIGIN) + (F.col("cell_row") + 1) * F.col("lat_step"))
    area = (F.sin(north) - F.sin(south)) * F.radians("lon_step") * EARTH_KM ** 2
    return spread.select(
        "zoom", "cell_row", "cell_col",
        cell_centre(F.col("cell_row"), LAT_ORIGIN, F.col("lat_step")).alias("latitude"),
        cell_centre(F.col("cell_col"), LON_ORIGIN, F.col("lon_step")).alias("longitude"),
        "population", (F.col("population") / area).alias("density"))
