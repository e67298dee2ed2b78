"""Stored detail level, elevation feed, qualified markers, joins beyond their broadcast
bound, numbering in scan order and stored versions."""

import json

from pyspark.sql import functions as F

from geoheat.operators import grid, ranking
from geoheat.plans import cities, layers, stored
from geoheat.schemas import LAYER_CELLS_SCHEMA
from geoheat.streaming import jobs
from tests.helpers import T0, plan_text


def _cells(spark, *rows):
    return spark.createDataFrame([(*r, T0) for r in rows], LAYER_CELLS_SCHEMA)


def test_detail_level_and_elevation_feed(spark, scratch_dir):
    # Made-up cells: one city without a population, one point without a latitude.
    _cells(spark, ("cities_all", "ROW0", "layer", "region", "05"),
           ("cities_all", "ROW0", "layer", "latitude", "1.0E1"),
           ("elevation_2", "ROW1", "grid", "hauteur", "NaN"),
           ("elevation_2", "ROW1", "grid", "latitude", "1.5"),
           ("elevation_2", "ROW1", "grid", "longitude", ""),
           ("elevation_3", "ROW2", "grid", "hauteur", "7")
           ).write.parquet(f"{scratch_dir}/layer_cells.parquet")
    rows = stored.read_stored_layer(spark, scratch_dir, "cities", 0).collect()
    assert [tuple(r) for r in rows] == [("ROW0", None, None, "05", None, 10.0, None)]
    feed = stored.elevation_json_feed(spark, scratch_dir).collect()
    assert [(r.feed, r.row_key, json.loads(r.json)) for r in feed] == [
        ("elevation_2", "ROW1", {"pop": "NaN", "lat": "1.5", "lon": ""})]


def test_qualified_markers_hold_the_whole_layer(spark, data_dir):
    got = stored.region_markers_qualified(spark, f"{data_dir}/sf0.001")
    want = layers.region_layer_qualified(spark, f"{data_dir}/sf0.001")
    total = [F.count("*"), F.sum("population")]
    assert got.agg(*total).first() == want.agg(*total).first()


def test_boxes_beyond_the_bound_are_not_broadcast(spark):
    points = spark.createDataFrame([(0.5, 0.5, 1.0), (3.0, 3.0, 2.0)],
                                   "latitude double, longitude double, height double")
    boxes = spark.createDataFrame([(1, 0.0, 1.0, 0.0, 1.0)], "box_id long, lat_min double, "
                                  "lat_max double, lon_min double, lon_max double")
    joined = grid.points_in_boxes(points, boxes, broadcast_rows=0)
    assert "SortMergeJoin" in plan_text(joined) and "BroadcastHashJoin" not in plan_text(joined)
    assert [tuple(r) for r in joined.collect()] == [(1, 0.5, 0.5, 1.0)]


def test_wide_boxes_take_few_cells_and_lose_no_point(spark):
    points = [(lat / 2, lon / 2, 1.0) for lat in range(-179, 180, 7) for lon in range(-359, 360, 9)]
    boxes = [(1, -90.0, 90.0, -180.0, 180.0), (2, -500.0, 500.0, -500.0, 500.0),
             (3, 8.0, 24.0, 16.0, 48.0), (4, -89.5, 89.5, 0.5, 5.0), (5, 3.0, 3.5, -179.5, 179.5),
             (6, -40.5, 31.0, -100.0, 64.5), (7, 10.0, 5.0, 0.0, 50.0)]
    frame = spark.createDataFrame(boxes, "box_id long, lat_min double, lat_max double, "
                                  "lon_min double, lon_max double")
    cells = grid.box_level_cells(frame).groupBy("box_id").count().collect()
    assert len(cells) == 6 and max(r["count"] for r in cells) <= grid.CELLS_PER_BOX
    want = sorted((b, *p) for b, south, north, west, east in boxes for p in points
                  if south < p[0] < north and west < p[1] < east)
    positions = spark.createDataFrame(points, "latitude double, longitude double, height double")
    for bound, join in ((2000, "BroadcastHashJoin"), (0, "SortMergeJoin")):
        joined = grid.points_in_boxes(positions, frame, broadcast_rows=bound)
        assert join in plan_text(joined)
        assert sorted(map(tuple, joined.collect())) == want


def test_numbering_in_scan_order_is_gapless(spark):
    rows = ranking.number_rows(spark.range(1000).repartition(7), [])
    assert sorted(r.ordinal for r in rows.collect()) == list(range(1000))


def test_fields_keep_their_places_without_a_line_number(spark, scratch_dir):
    split = spark.createDataFrame([("f", None, ["aa", "b"])],
                                  "file_name string, line_no long, fields array<string>")
    cities.write_fields(split, f"{scratch_dir}/fields")
    assert spark.read.text(f"{scratch_dir}/fields").first()[0] == "f\t\taa\tb"


def test_a_half_written_batch_loses_no_cells(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"

    def add(*rows):
        _cells(spark, *rows).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LAYER_CELLS_SCHEMA).parquet(source)
        jobs.run_current_cells(stream, out, f"{scratch_dir}/checkpoint", buckets=1)

    add(("t", "ROW0", "layer", "pays", "aa"))
    # What a batch that stopped midway may leave behind.
    _cells(spark, ("t", "ROW9", "layer", "pays", "partial")).drop("table_name").write.parquet(
        f"{out}/table_name=t/bucket=0/version=1")
    add(("t", "ROW1", "layer", "pays", "bb"))
    got = {(r.row_key, r.value) for r in jobs.published_cells(spark, out).collect()}
    assert got == {("ROW0", "aa"), ("ROW1", "bb")}
