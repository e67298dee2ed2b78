"""Elevation grids: cells, per-cell totals, the zoom pyramid and box queries.

The grid's origin is (-90, -180). A point belongs to the cell closed below
and open above, so a point on a grid line goes to the cell above or to its
right, and every zoom level holds every point once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.numbers import cell_centre, cell_index
from geoheat.schemas import ZOOM_1, Zoom
from geoheat.session import ensure_checkpoint_dir

LAT_ORIGIN = -90.0
LON_ORIGIN = -180.0

# Side of the coarse cells used to match points with boxes, in degrees.
BOX_CELL_DEGREES = 1.0
# Box cells at most this many rows (about 64 bytes each, so some 64 MB) are
# broadcast to the points; more are joined by a shuffle on the cell key.
BOX_BROADCAST_ROWS = 1_000_000
# A box is matched with its points in at most this many cells: the cells of a
# large box have sides doubled as often as that takes.
CELLS_PER_BOX = 192
BOX_COLUMNS = ("box_id", "lat_min", "lat_max", "lon_min", "lon_max")
HEIGHT_TOTALS = ("n", "height_sum", "height_min", "height_max")


def assign_cell(points: DataFrame, zoom: Zoom = ZOOM_1) -> DataFrame:
    """Add cell_row, cell_col and the cell's centre cell_lat, cell_lon."""
    row = cell_index(F.col("latitude"), LAT_ORIGIN, zoom.lat_step, zoom.n_rows)
    col = cell_index(F.col("longitude"), LON_ORIGIN, zoom.lon_step, zoom.n_cols)
    return (points.withColumn("cell_row", row).withColumn("cell_col", col)
            .withColumn("cell_lat", cell_centre(F.col("cell_row"), LAT_ORIGIN, zoom.lat_step))
            .withColumn("cell_lon", cell_centre(F.col("cell_col"), LON_ORIGIN, zoom.lon_step)))


def cell_totals(cells: DataFrame, keys: Sequence[str] = ("cell_row", "cell_col")) -> DataFrame:
    """Point count and height sum per cell: the measures that roll up."""
    return cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.sum("height").alias("height_sum"))


def grid_sum(points: DataFrame, zoom: Zoom = ZOOM_1) -> DataFrame:
    """Height sum per non-empty cell, placed at the cell's centre."""
    return _with_centre(cell_totals(assign_cell(points, zoom)), zoom).select(
        "cell_row", "cell_col", "latitude", "longitude", "height_sum")


def grid_mean(points: DataFrame, zoom: Zoom = ZOOM_1) -> DataFrame:
    """Point count and mean height per non-empty cell."""
    totals = _with_centre(cell_totals(assign_cell(points, zoom)), zoom)
    return totals.select("cell_row", "cell_col", "latitude", "longitude", "n",
                         (F.col("height_sum") / F.col("n")).alias("height_mean"))


def _with_centre(totals: DataFrame, zoom: Zoom) -> DataFrame:
    return (totals
            .withColumn("latitude", cell_centre(F.col("cell_row"), LAT_ORIGIN, zoom.lat_step))
            .withColumn("longitude", cell_centre(F.col("cell_col"), LON_ORIGIN, zoom.lon_step)))


def grid_cells(zooms: DataFrame) -> DataFrame:
    """Every cell of every zoom, empty or not, with its bounds.

    Rows of cells are generated first and spread over the cluster; each
    task then generates the columns of its rows, so no task makes a whole
    fine grid on its own.
    """
    rows = zooms.select("zoom", "lat_step", "lon_step", "n_cols",
                        F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("cell_row"))
    spread = rows.repartition("zoom", "cell_row")
    cells = spread.select("zoom", "lat_step", "lon_step", "cell_row",
                          F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("cell_col"))
    return cells.select(
        "zoom", F.col("cell_row").cast("int").alias("cell_row"),
        F.col("cell_col").cast("int").alias("cell_col"),
        (F.lit(LAT_ORIGIN) + F.col("cell_row") * F.col("lat_step")).alias("lat_min"),
        (F.lit(LAT_ORIGIN) + F.col("cell_row") * F.col("lat_step") + F.col("lat_step")).alias("lat_max"),
        (F.lit(LON_ORIGIN) + F.col("cell_col") * F.col("lon_step")).alias("lon_min"),
        (F.lit(LON_ORIGIN) + F.col("cell_col") * F.col("lon_step") + F.col("lon_step")).alias("lon_max"),
    )


def _nests(fine: Zoom, coarse: Zoom) -> int | None:
    """The power-of-two factor by which ``coarse`` doubles ``fine``'s cells,
    or None when its cells are not unions of ``fine``'s."""
    ratio_lat = coarse.lat_step / fine.lat_step
    ratio_lon = coarse.lon_step / fine.lon_step
    if ratio_lat != ratio_lon or ratio_lat < 1 or ratio_lat != int(ratio_lat):
        return None
    k = int(ratio_lat)
    if k & (k - 1):
        return None
    if coarse.n_rows * k < fine.n_rows or coarse.n_cols * k < fine.n_cols:
        return None
    if (fine.n_rows + k - 1) // k != coarse.n_rows or (fine.n_cols + k - 1) // k != coarse.n_cols:
        return None
    return k


def split_zooms(zooms: list[Zoom]) -> tuple[Zoom, dict[int, int], list[Zoom]]:
    """The finest zoom, the power-of-two factor of each zoom that nests in
    it (itself included, factor 1), and the zooms that do not nest."""
    if not zooms:
        raise ValueError("no zoom levels")
    fine = min(zooms, key=lambda z: (z.lat_step, z.lon_step))
    factors = {z.zoom: _nests(fine, z) for z in zooms}
    direct = [z for z in zooms if factors[z.zoom] is None]
    return fine, {k: v for k, v in factors.items() if v is not None}, direct


def pyramid_cells(points: DataFrame, zooms: list[Zoom]) -> DataFrame:
    """The cells that are counted: each point once at the finest zoom, and
    once more per zoom that does not nest in it. Columns zoom, cell_row,
    cell_col, height."""
    fine, _, direct = split_zooms(zooms)
    if direct:
        return zoom_cells(points, [fine, *direct])
    return points.select(
        F.lit(fine.zoom).alias("zoom"),
        cell_index(F.col("latitude"), LAT_ORIGIN, fine.lat_step, fine.n_rows).alias("cell_row"),
        cell_index(F.col("longitude"), LON_ORIGIN, fine.lon_step, fine.n_cols).alias("cell_col"),
        "height")


def roll_up(totals: DataFrame, zooms: list[Zoom]) -> DataFrame:
    """Per-zoom totals (n, height_sum) from the totals of ``pyramid_cells``:
    finest cells are rolled up into every zoom that nests in the finest,
    with cell indexes shifted right; other zooms pass through. The rolled
    part aggregates cells, never points."""
    fine, factors, direct = split_zooms(zooms)
    shifts = F.array(*[F.struct(F.lit(z).alias("zoom"), F.lit(k.bit_length() - 1).alias("shift"))
                       for z, k in factors.items()])
    finest = totals.where(F.col("zoom") == fine.zoom) if direct else totals
    rolled = (finest.select("*", F.explode(shifts).alias("_z")).select(
        F.col("_z.zoom").alias("zoom"),
        F.expr("shiftright(cell_row, _z.shift)").alias("cell_row"),
        F.expr("shiftright(cell_col, _z.shift)").alias("cell_col"), "n", "height_sum")
        .groupBy("zoom", "cell_row", "cell_col")
        .agg(F.sum("n").alias("n"), F.sum("height_sum").alias("height_sum")))
    if not direct:
        return rolled
    others = totals.where(F.col("zoom") != fine.zoom).select(
        "zoom", "cell_row", "cell_col", "n", "height_sum")
    return rolled.unionByName(others)


def pyramid(points: DataFrame, zooms: list[Zoom]) -> DataFrame:
    """Height sum, count and mean per non-empty cell at every zoom level.

    Points are aggregated once at the finest zoom; a coarser zoom whose cells
    are unions of finest cells (steps doubled a power of two times) is rolled
    up from those totals, so the second shuffle moves cells, not points.
    Zooms that do not nest are computed from the points directly. Means are
    divided last, from sums and counts.
    """
    totals = cell_totals(pyramid_cells(points, zooms), ("zoom", "cell_row", "cell_col"))
    return with_centres(roll_up(totals, zooms), zooms)


def zoom_cells(points: DataFrame, zooms: list[Zoom]) -> DataFrame:
    """Each point once per zoom, with that zoom's cell: zoom, cell_row,
    cell_col and height."""
    cells = F.array(*[F.struct(
        F.lit(z.zoom).alias("zoom"),
        cell_index(F.col("latitude"), LAT_ORIGIN, z.lat_step, z.n_rows).alias("cell_row"),
        cell_index(F.col("longitude"), LON_ORIGIN, z.lon_step, z.n_cols).alias("cell_col"))
        for z in zooms])
    return points.select("height", F.explode(cells).alias("_c")).select("_c.*", "height")


def with_centres(totals: DataFrame, zooms: list[Zoom]) -> DataFrame:
    """Per-zoom cell totals (n, height_sum) with the cell's centre and mean."""
    steps = F.array(*[F.struct(F.lit(z.zoom).alias("zoom"), F.lit(z.lat_step).alias("lat_step"),
                               F.lit(z.lon_step).alias("lon_step")) for z in zooms])
    step_of = F.filter(steps, lambda s: s["zoom"] == F.col("zoom"))[0]
    return totals.select(
        F.col("zoom").cast("int").alias("zoom"), "cell_row", "cell_col",
        cell_centre(F.col("cell_row"), LAT_ORIGIN, step_of["lat_step"]).alias("latitude"),
        cell_centre(F.col("cell_col"), LON_ORIGIN, step_of["lon_step"]).alias("longitude"),
        "height_sum", F.col("n").cast("bigint").alias("n"),
        (F.col("height_sum") / F.col("n")).alias("height_mean"))


def zoom_totals(pyramid_rows: DataFrame, zooms: DataFrame) -> DataFrame:
    """Cells, points and height per zoom: the same n and height_sum at every
    zoom shows the pyramid holds every point once."""
    per_zoom = pyramid_rows.groupBy("zoom").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n"),
        F.sum("height_sum").alias("height_sum"))
    return (zooms.select(F.col("zoom").cast("int").alias("zoom"))
            .join(per_zoom, "zoom", "left")
            .select("zoom", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("height_sum", F.lit(0.0)).alias("height_sum")))


def within_box(points: DataFrame, lat_min: float, lat_max: float,
               lon_min: float, lon_max: float) -> DataFrame:
    """Points strictly inside one box; points on its edge are out."""
    return points.where((F.col("latitude") > lat_min) & (F.col("latitude") < lat_max)
                        & (F.col("longitude") > lon_min) & (F.col("longitude") < lon_max))


def usable_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with all four bounds present."""
    return boxes.where(F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
                       & F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull())


def _grid_size(degrees: float) -> tuple[int, int]:
    return int(round(180.0 / degrees)), int(round(360.0 / degrees))


def _coarse(coordinate, origin: float, cells: int, degrees: float):
    return F.least(F.greatest(F.floor((coordinate - F.lit(origin)) / F.lit(degrees)), F.lit(0)),
                   F.lit(cells - 1)).cast("int")


def _box_corners(boxes: DataFrame, degrees: float) -> DataFrame:
    """Boxes with a positive area and the coarse cells of their corners: rows
    _r0 to _r1, columns _c0 to _c1. A box with swapped corners or no width
    can hold no point and gives no row."""
    n_lat, n_lon = _grid_size(degrees)
    open_boxes = usable_boxes(boxes).where((F.col("lat_min") < F.col("lat_max"))
                                           & (F.col("lon_min") < F.col("lon_max")))
    return open_boxes.select(
        *BOX_COLUMNS, _coarse(F.col("lat_min"), LAT_ORIGIN, n_lat, degrees).alias("_r0"),
        _coarse(F.col("lat_max"), LAT_ORIGIN, n_lat, degrees).alias("_r1"),
        _coarse(F.col("lon_min"), LON_ORIGIN, n_lon, degrees).alias("_c0"),
        _coarse(F.col("lon_max"), LON_ORIGIN, n_lon, degrees).alias("_c1"))


def _each_cell(corners: DataFrame) -> DataFrame:
    rows = corners.select("*", F.explode(F.sequence("_r0", "_r1")).alias("_r"))
    return rows.select("*", F.explode(F.sequence("_c0", "_c1")).alias("_c"))


def box_cells(boxes: DataFrame, degrees: float = BOX_CELL_DEGREES) -> DataFrame:
    """Each box with a positive area, once per coarse cell it touches.

    The number of rows per box is bounded by the coarse grid's size.
    """
    return _each_cell(_box_corners(boxes, degrees)).select(*BOX_COLUMNS, "_r", "_c")


def _levels(degrees: float) -> range:
    """How often the sides of coarse cells are doubled: from never to as often
    as it takes until ``CELLS_PER_BOX`` cells cover the globe."""
    n_lat, n_lon = _grid_size(degrees)
    last = 0
    while (((n_lat - 1) >> last) + 1) * (((n_lon - 1) >> last) + 1) > CELLS_PER_BOX:
        last += 1
    return range(last + 1)


def _level_cell(level, row, col):
    """One number for a cell of a level."""
    return (level.cast("bigint") * F.lit(1 << 48) + row.cast("bigint") * F.lit(1 << 24) + col)


def box_level_cells(boxes: DataFrame, degrees: float = BOX_CELL_DEGREES) -> DataFrame:
    """Each box with a positive area, once per cell it touches on the finest
    level where these are at most ``CELLS_PER_BOX``; the cell is in _cell.

    _inner marks cells between those of the box's edges: as cells ascend with
    their coordinate, all their points lie strictly inside the box.
    """
    def touched(low: str, high: str, level: int):
        return (F.shiftright(high, level) - F.shiftright(low, level) + 1).cast("bigint")

    level = F.coalesce(*[
        F.when(touched("_r0", "_r1", k) * touched("_c0", "_c1", k) <= CELLS_PER_BOX, F.lit(k))
        for k in _levels(degrees)])
    corners = _box_corners(boxes, degrees).withColumn("_level", level)
    corners = corners.select(*BOX_COLUMNS, "_level", *[
        F.expr(f"shiftright({c}, _level)").alias(c) for c in ("_r0", "_r1", "_c0", "_c1")])
    inner = ((F.col("_r") > F.col("_r0")) & (F.col("_r") < F.col("_r1"))
             & (F.col("_c") > F.col("_c0")) & (F.col("_c") < F.col("_c1")))
    return _each_cell(corners).select(
        *BOX_COLUMNS, _level_cell(F.col("_level"), F.col("_r"), F.col("_c")).alias("_cell"),
        inner.alias("_inner"))


def _level_points(keyed: DataFrame, degrees: float) -> DataFrame:
    """Each keyed point once per level, with its cell there."""
    cells = F.array(*[_level_cell(F.lit(k), F.shiftright("_r", k), F.shiftright("_c", k))
                      for k in _levels(degrees)])
    return keyed.select("latitude", "longitude", "height", F.explode(cells).alias("_cell"))


def _keyed_points(points: DataFrame, degrees: float) -> DataFrame:
    n_lat, n_lon = _grid_size(degrees)
    return points.select(
        "latitude", "longitude", "height",
        _coarse(F.col("latitude"), LAT_ORIGIN, n_lat, degrees).alias("_r"),
        _coarse(F.col("longitude"), LON_ORIGIN, n_lon, degrees).alias("_c"))


def _bounded(side: DataFrame, broadcast_rows: int) -> DataFrame:
    # Without a hint Spark may still broadcast rows whose size it underestimates.
    return F.broadcast(side) if side.count() <= broadcast_rows else side.hint("merge")


def points_in_boxes(points: DataFrame, boxes: DataFrame, degrees: float = BOX_CELL_DEGREES,
                    broadcast_rows: int = BOX_BROADCAST_ROWS) -> DataFrame:
    """Range join: every (box, point) with the point strictly inside the box.

    Boxes are cut into a few cells each, large boxes into large cells, and
    points are keyed by their one cell of every size, so the join is an
    equi-join on the cell followed by the exact strict test; a pair is found
    once. The box side is broadcast only when its row count is at most
    ``broadcast_rows``, and points are then dealt evenly over the tasks, since
    each may give many rows; otherwise both sides are shuffled on the cell and
    adaptive execution splits skewed cells.
    """
    keyed = _keyed_points(points, degrees)
    cells = box_level_cells(boxes, degrees)
    if cells.count() <= broadcast_rows:
        tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = keyed.repartition(tasks).sortWithinPartitions("_r", "_c")
        cells = F.broadcast(cells)
    else:
        cells = cells.hint("merge")
    joined = _level_points(keyed, degrees).join(cells, "_cell")
    return joined.where(F.col("_inner") | _strictly_inside()).select(
        "box_id", "latitude", "longitude", "height")


def _strictly_inside():
    return ((F.col("latitude") > F.col("lat_min")) & (F.col("latitude") < F.col("lat_max"))
            & (F.col("longitude") > F.col("lon_min")) & (F.col("longitude") < F.col("lon_max")))


def within_bounds(joined: DataFrame) -> DataFrame:
    return joined.where(_strictly_inside())


def box_height_summary(points: DataFrame, boxes: DataFrame, degrees: float = BOX_CELL_DEGREES,
                       broadcast_rows: int = BOX_BROADCAST_ROWS) -> DataFrame:
    """Per box with four bounds: points strictly inside and their height statistics.

    Points are totalled once per coarse cell, together with the extent they really
    cover. A box takes the totals of every cell whose points all lie inside it;
    single points are tested only in cells that a box cuts through. Boxes holding
    no point get n = 0 and NULL statistics.
    """
    keyed = _keyed_points(points, degrees)
    totals = keyed.groupBy("_r", "_c").agg(
        *_height_totals(F.count(F.lit(1)), "height", "height", "height"),
        F.min("latitude").alias("_south"), F.max("latitude").alias("_north"),
        F.min("longitude").alias("_west"), F.max("longitude").alias("_east"))
    ensure_checkpoint_dir(points.sparkSession)
    met = totals.join(_bounded(box_cells(boxes, degrees), broadcast_rows), ["_r", "_c"])
    met = met.withColumn("_whole", (F.col("_south") > F.col("lat_min"))
                         & (F.col("_north") < F.col("lat_max"))
                         & (F.col("_west") > F.col("lon_min"))
                         & (F.col("_east") < F.col("lon_max"))).checkpoint()
    cut = met.where(~F.col("_whole") & (F.col("_north") > F.col("lat_min"))
                    & (F.col("_south") < F.col("lat_max")) & (F.col("_east") > F.col("lon_min"))
                    & (F.col("_west") < F.col("lon_max"))).select(
        "_r", "_c", "box_id", "lat_min", "lat_max", "lon_min", "lon_max")
    single = within_bounds(keyed.join(_bounded(cut, broadcast_rows), ["_r", "_c"])).groupBy(
        "box_id").agg(*_height_totals(F.count(F.lit(1)), "height", "height", "height"))
    parts = met.where("_whole").select("box_id", *HEIGHT_TOTALS).unionByName(single)
    stats = parts.groupBy("box_id").agg(*_height_totals(F.sum("n"), *HEIGHT_TOTALS[1:]))
    return (usable_boxes(boxes).select("box_id").join(stats, "box_id", "left")
            .select("box_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "height_sum", "height_min", "height_max",
                    (F.col("height_sum") / F.col("n")).alias("height_mean")))


def _height_totals(count, total: str, least: str, greatest: str) -> list:
    return [count.alias("n"), F.sum(total).alias("height_sum"), F.min(least).alias("height_min"),
            F.max(greatest).alias("height_max")]
