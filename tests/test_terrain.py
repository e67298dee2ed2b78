"""Height maps without holes and their contour lines, on small made-up grids."""

import itertools
import random

from pyspark.sql import functions as F

from geoheat.operators import contours, heights
from geoheat.schemas import ZOOM_1, Zoom

GRID = Zoom(1, 10.0, 60.0, 6, 6, "t")
CELLS = "cell_row int, cell_col int, latitude double, longitude double, height double"


def cells(spark, values):
    rows = [(r, c, -85.0 + 10 * r, -150.0 + 60 * c, h)
            for r, row in enumerate(values) for c, h in enumerate(row)]
    return spark.createDataFrame(rows, CELLS)


def lines_of(spark, values, levels=(500,)):
    found = {}
    for r in contours.height_contours(cells(spark, values), GRID, levels).collect():
        found.setdefault(r.line, []).append(r)
    return [sorted(line, key=lambda r: r.position) for line in found.values()]


def test_a_hill_gives_one_closed_line_against_the_clock(spark):
    values = [[0.0] * 6 for _ in range(6)]
    values[2][2] = 1000.0
    [line] = lines_of(spark, values)
    assert all(r.closed for r in line)
    assert [(r.cell_row, r.cell_col, r.side) for r in line] == [
        (1, 2, "north"), (2, 2, "east"), (2, 2, "north"), (2, 1, "east")]
    assert (line[0].latitude, line[0].longitude) == (-70.0, -30.0)


def test_saddles_and_missing_heights(spark):
    low, high = 0.0, 900.0
    flat = [[low] * 6 for _ in range(6)]
    flat[2][2] = flat[3][3] = high  # the middle of their square is below the level
    assert sorted(len(line) for line in lines_of(spark, flat)) == [4, 4]
    flat[2][2] = flat[3][3] = 1200.0
    assert [len(line) for line in lines_of(spark, flat)] == [8]
    flat[1][1] = None
    [line] = lines_of(spark, flat)
    assert not line[0].closed


def test_lines_follow_every_crossed_side_with_higher_ground_on_the_left(spark):
    rng = random.Random(2)
    values = [[None if rng.random() < 0.1 else float(rng.randrange(0, 2000, 50)) for _ in range(6)]
              for _ in range(6)]
    known = {(r, c) for r in range(6) for c in range(6) if values[r][c] is not None}
    levels = (500, 1000)
    crossed = set()
    for r, c in itertools.product(range(5), range(6)):
        square = [(r, c), (r, (c + 1) % 6), (r + 1, c), (r + 1, (c + 1) % 6)]
        if known.issuperset(square):
            for a, b, side in ((0, 1, "east"), (2, 3, "east"), (0, 2, "north"), (1, 3, "north")):
                low, high = sorted(values[y][x] for y, x in (square[a], square[b]))
                crossed |= {(level, *square[a], side) for level in levels if low < level <= high}
    lines = lines_of(spark, values, levels)
    points = [(r.level, r.cell_row, r.cell_col, r.side) for line in lines for r in line]
    assert len(points) == len(set(points)) and set(points) == crossed
    for line in lines:
        assert [r.position for r in line] == list(range(1, len(line) + 1))
        for p, q in zip(line, line[1:] + line[:1] * line[0].closed):
            if p.side == "north":  # higher ground to the north is on the left of a line going east
                east = (q.longitude - p.longitude + 180) % 360 - 180
                up = values[p.cell_row + 1][p.cell_col] > values[p.cell_row][p.cell_col]
                assert east > 0 if up else east < 0
            else:
                up = values[p.cell_row][(p.cell_col + 1) % 6] > values[p.cell_row][p.cell_col]
                assert q.latitude < p.latitude if up else q.latitude > p.latitude


def test_measured_cells_keep_their_mean_and_holes_take_the_next_zoom(spark):
    zooms = [ZOOM_1, Zoom(2, 2.8125, 5.625, 64, 64, "b"), Zoom(3, 5.625, 11.25, 32, 32, "c")]
    grid = spark.createDataFrame([(0, 0), (0, 1), (3, 3), (9, 9)], "cell_row int, cell_col int")
    pyramid = spark.createDataFrame(
        [(1, 0, 0, 5.0), (2, 0, 0, 7.0), (3, 0, 0, 9.0)],
        "zoom int, cell_row int, cell_col int, height_mean double")
    got = heights.filled_grid(grid, pyramid, zooms).orderBy(F.col("cell_row"), F.col("cell_col"))
    assert [(r.height, r.source_zoom) for r in got.collect()] == [(5.0, 1), (7.0, 2), (9.0, 3), (None, None)]
