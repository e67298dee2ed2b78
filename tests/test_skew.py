"""A hot key holding most rows: results stay whole and the shuffle join
splits the hot cell."""

import random

from pyspark.sql import functions as F

from geoheat.operators import grid, ingest, layers
from tests.helpers import city_lines, dem_lines, plan_text

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _hot_points(spark):
    # Made-up elevation lines: most points in one 1-degree cell, the rest spread.
    rng = random.Random(1)
    lines = [f"{10 + rng.random():.6f},{20 + rng.random():.6f},{rng.randint(0, 900)}"
             for _ in range(6000)]
    lines += [f"{rng.uniform(-80, 80):.6f},{rng.uniform(-170, 170):.6f},{rng.randint(0, 900)}"
              for _ in range(600)]
    return ingest.valid_elevation(ingest.load_elevation(dem_lines(spark, lines))).repartition(8)


def _boxes(spark):
    return spark.createDataFrame(
        [(1, "globe", -90.0, 90.0, -180.0, 180.0), (2, "hot", 10.2, 10.8, 20.1, 20.9),
         (3, "wide", 0.0, 40.0, 0.0, 40.0), (4, "swapped", 11.0, 10.0, 20.0, 21.0)],
        "box_id bigint, label string, lat_min double, lat_max double, lon_min double, "
        "lon_max double")


def test_hot_cell_is_split_in_the_shuffle_join(spark):
    points, boxes = _hot_points(spark), _boxes(spark)
    expected = sorted(map(tuple, grid.points_in_boxes(points, boxes).collect()))
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        shuffled = grid.points_in_boxes(points, boxes, broadcast_rows=0)
        got = sorted(map(tuple, shuffled.collect()))
        plan = plan_text(shuffled)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
    assert "SortMergeJoin" in plan and "skew=true" in plan.replace(" ", "").lower()


def test_hot_country_gives_whole_results(spark):
    # Made-up city lines: one country holds two thirds of the rows.
    rng = random.Random(2)
    rows = [f"hot,c{rng.randint(0, 50)},C,0{rng.randint(1, 9)},{rng.randint(1, 100)},1.0,2.0"
            for _ in range(4000)]
    rows += [f"k{i % 40},c{i % 70},C,01,{i},3.0,4.0" for i in range(2000)]
    valid = ingest.valid_cities(ingest.load_cities(city_lines(spark, rows).repartition(8)))
    got = {r.country: (r.population, r.latitude) for r in layers.country_layer(valid).collect()}
    pops = {}
    for line in rows:
        f = line.split(",")
        pops[f[0]] = pops.get(f[0], 0) + int(f[4])
    assert {k: v[0] for k, v in got.items()} == pops
    assert got["hot"][1] == 1.0
    totals = layers.city_layers(valid).groupBy("level").agg(F.sum("population")).collect()
    assert len({r[1] for r in totals}) == 1
