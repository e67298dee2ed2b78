"""Physical plan shapes: no Python evaluation, bounded top-K, a single
exchange for the layers, and no nested-loop joins."""

import itertools

from geoheat.operators import grid, ingest, layers, ranking, spellings
from geoheat.operators.graph import connected_groups
from geoheat.operators.register import city_register
from geoheat.plans import cities, elevation, layers as layer_plans, stored
from geoheat.session import stored as stored_rows
from geoheat.sources import tables
from tests.helpers import plan_text


def _plan(df):
    return plan_text(df)


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def test_no_python_evaluation_in_queries(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for fn in (cities.load_cities, cities.population_histogram, cities.top_k_cities,
               layer_plans.country_layer, layer_plans.layer_counts, elevation.assign_cell,
               elevation.zoom_totals, elevation.box_height_summary, stored.map_markers,
               stored.layer_json_feed):
        plan = _plan(fn(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__


def test_country_layer_has_one_exchange_and_pruned_scan(spark, data_dir):
    valid = ingest.valid_cities(ingest.load_cities(tables.city_lines(spark, f"{data_dir}/sf0.01")))
    df = layers.country_layer(valid)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_three_layers_share_one_exchange(spark, data_dir):
    valid = ingest.valid_cities(ingest.load_cities(tables.city_lines(spark, f"{data_dir}/sf0.01")))
    plan = _plan(layers.aggregate_levels(valid))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_top_k_is_bounded(spark, data_dir):
    cities_df = ingest.load_cities(tables.city_lines(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in _plan(ranking.top_k_cities(cities_df, 10))
    assert "TakeOrderedAndProject" in _plan(ranking.top_k_cities(cities_df, 10, ties="rows"))


def test_range_join_and_pyramid_avoid_nested_loops(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    points = ingest.valid_elevation(ingest.load_elevation(tables.dem_lines(spark, root)))
    pairs = grid.points_in_boxes(points, tables.survey_boxes(spark, root))
    pyramid = grid.pyramid(points, tables.zoom_list(tables.zoom_levels(spark, root)))
    for df in (pairs, pyramid):
        plan = _final_plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in _final_plan(pairs)


def test_range_join_falls_back_to_a_shuffle_join(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    points = ingest.valid_elevation(ingest.load_elevation(tables.dem_lines(spark, root)))
    boxes = tables.survey_boxes(spark, root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = grid.points_in_boxes(points, boxes, broadcast_rows=0)
        plan = _final_plan(shuffled)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        broadcast = grid.points_in_boxes(points, boxes)
        assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_pyramid_second_shuffle_moves_cells(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    points = ingest.valid_elevation(ingest.load_elevation(tables.dem_lines(spark, root)))
    plan = _plan(grid.pyramid(points, tables.zoom_list(tables.zoom_levels(spark, root))))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Generate explode" in plan


def test_groups_start_each_round_from_files(spark):
    # A checkpoint would carry conditions over, and planning takes longer with every round.
    nodes = spark.range(8).withColumnRenamed("id", "node")
    groups = connected_groups(nodes, nodes.where("node > 0").selectExpr("node as a", "node - 1 as b"))
    assert {r.group for r in groups.collect()} == {0}
    assert "FileScan parquet" in _plan(groups) and "ExistingRDD" not in _plan(groups)


def test_names_are_not_broadcast_with_all_their_spellings(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    register = stored_rows(city_register(tables.city_lines(spark, root)))
    plan = _plan(spellings.match_places(tables.census_places(spark, root), register)).splitlines()
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            below = itertools.takewhile(lambda x: len(x) - len(x.lstrip(" :+-")) > depth, plan[i + 1:])
            assert not any("Generate explode" in x for x in below)
