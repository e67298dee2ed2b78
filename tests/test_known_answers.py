"""Answers worked out by hand or by trying every pair, on rows made up for the tests."""

import random

from geoheat.operators import grid, ingest, layers, quality
from geoheat.plans.cities import city_rows, profile_cities
from geoheat.plans.layers import build_city_layers
from geoheat.schemas import Zoom
from geoheat.sources.tables import read_stored
from tests.helpers import as_set, city_lines, plan_text

POINTS = "latitude double, longitude double, height double"
BOXES = "box_id long, lat_min double, lat_max double, lon_min double, lon_max double"
# Four cells of 90 by 180 degrees.
COARSE = Zoom(1, 90.0, 180.0, 2, 2, "coarse")


def test_grid_cells_bounds(spark):
    zooms = spark.createDataFrame([(1, 90.0, 180.0, 2, 2, "coarse")],
                                  "zoom int, lat_step double, lon_step double, n_rows int, "
                                  "n_cols int, table_name string")
    got = as_set(grid.grid_cells(zooms), "zoom", "cell_row", "cell_col", "lat_min", "lat_max",
                 "lon_min", "lon_max")
    assert got == {(1, 0, 0, -90.0, 0.0, -180.0, 0.0), (1, 0, 1, -90.0, 0.0, 0.0, 180.0),
                   (1, 1, 0, 0.0, 90.0, -180.0, 0.0), (1, 1, 1, 0.0, 90.0, 0.0, 180.0)}


def test_grid_sum_and_mean(spark):
    # The second point lies on both inner grid lines, so it belongs above and to the right.
    points = spark.createDataFrame([(-1.0, -1.0, 5.0), (0.0, 0.0, 10.0), (89.0, 179.0, 20.0)], POINTS)
    assert as_set(grid.grid_sum(points, COARSE), "cell_row", "cell_col", "latitude", "longitude",
                  "height_sum") == {(0, 0, -45.0, -90.0, 5.0), (1, 1, 45.0, 90.0, 30.0)}
    assert as_set(grid.grid_mean(points, COARSE), "cell_row", "cell_col", "n", "height_mean") == {
        (0, 0, 1, 5.0), (1, 1, 2, 15.0)}


def test_layer_counts(spark):
    lines = city_lines(spark, ["aa,x,X,01,5,1,1", "aa,y,Y,01,6,1,1", "bb,x,X,02,7,1,1", "bb,z,Z,02,,1,1"])
    assert as_set(layers.layer_counts(ingest.valid_cities(ingest.load_cities(lines))), "level", "n") == {
        ("all", 3), ("country", 2), ("region", 2), ("city", 2)}


def test_build_stores_the_count_of_empty_levels(spark, scratch_dir):
    build_city_layers(city_lines(spark, ["aa,x,X,01,,1,1"]), scratch_dir)
    assert as_set(read_stored(spark, f"{scratch_dir}/layer_counts"), "level", "n") == {
        ("all", 0), ("country", 0), ("region", 0), ("city", 0)}


def test_profile_stores_its_counters(spark, scratch_dir):
    lines = city_lines(spark, ["aa,x,X,01,5,1,1", "aa,x,X,01,5,1,1", "bb,y,Y,02,,1,1", "bb,,Z,02,n/a,1,1"])
    profile_cities(lines, f"{scratch_dir}/p")
    counters = read_stored(spark, f"{scratch_dir}/p-counters")
    assert as_set(counters, "nb_cities", "nb_pop", "total_pop") == {(3, 2, 10)}


def test_box_summary_equals_trying_every_pair(spark):
    rng = random.Random(5)
    # A tenth of a degree as lattice puts many points on box and cell edges.
    points = [(rng.randrange(-50, 50) / 10, rng.randrange(-50, 50) / 10, float(rng.randrange(-20, 900)))
              for _ in range(600)] + [(-89.9, -179.9, 1.0), (89.9, 179.9, 2.0)]
    boxes = [(1, -90.0, 90.0, -180.0, 180.0), (2, -2.0, 3.0, -1.0, 4.0), (3, 0.3, 0.9, 0.1, 2.2),
             (4, 3.0, -2.0, -1.0, 4.0), (5, 1.0, 1.0, 0.0, 2.0), (6, 40.0, 50.0, 40.0, 50.0),
             (7, None, 1.0, 0.0, 1.0), (8, -4.95, 4.85, -3.0, 5.0)]
    expected = set()
    for box, south, north, west, east in boxes:
        if south is None:
            continue
        inside = [h for lat, lon, h in points if south < lat < north and west < lon < east]
        expected.add((box, len(inside), *((sum(inside), min(inside), max(inside),
                                           round(sum(inside) / len(inside), 9)) if inside else [None] * 4)))
    for broadcast_rows in (1000, 0):
        got = grid.box_height_summary(spark.createDataFrame(points, POINTS),
                                      spark.createDataFrame(boxes, BOXES), broadcast_rows=broadcast_rows)
        assert {(*r[:5], r[5] if r[5] is None else round(r[5], 9)) for r in got.collect()} == expected


def test_reloaded_files_counts_lines_exactly(spark):
    once = [("s", "a", n, 1) for n in range(1, 40)]
    twice = [("s", "b", n, at) for n in (1, 32768, 32769, 100000) for at in (1, 2)] + [("s", "b", 7, 3)]
    lines = spark.createDataFrame(once + twice, "source string, file_name string, line_no long, "
                                                "loaded_at long").repartition(5)
    assert [tuple(r) for r in quality.reloaded_files(lines).collect()] == [("s", "b", 9, 5, 1, 3)]


def test_unused_fields_are_not_read(spark, data_dir):
    def plan(*columns):
        return plan_text(city_rows(spark, f"{data_dir}/sf0.001", *columns), "extended").split("Physical Plan")[1]
    assert "latitude" in plan() and "as double" in plan()
    assert "latitude" not in plan("country", "population") and "as double" not in plan("country", "population")
