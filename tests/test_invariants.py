"""Laws the results obey whatever the data: totals agree across levels and
zooms, counts add up, and nothing depends on partitioning."""

from pyspark.sql import functions as F

from geoheat.operators import grid, ingest, layers, stats
from geoheat.sources import tables
from tests.helpers import as_set


def _valid_cities(spark, root):
    return ingest.valid_cities(ingest.load_cities(tables.city_lines(spark, root)))


def test_population_totals_agree_across_levels(spark, data_dir):
    valid = _valid_cities(spark, f"{data_dir}/odd")
    totals = layers.city_layers(valid).groupBy("level").agg(F.sum("population").alias("p"))
    assert len({r.p for r in totals.collect()}) == 1
    qualified = layers.region_layer(valid, qualified=True).groupBy("region").agg(
        F.sum("population").alias("population"))
    assert as_set(qualified, "region", "population") == as_set(
        layers.region_layer(valid), "region", "population")


def test_height_totals_agree_across_zooms(spark, data_dir):
    root = f"{data_dir}/odd"
    points = ingest.valid_elevation(ingest.load_elevation(tables.dem_lines(spark, root)))
    zooms = tables.zoom_list(tables.zoom_levels(spark, root))
    totals = grid.zoom_totals(grid.pyramid(points, zooms), tables.zoom_levels(spark, root))
    rows = totals.collect()
    n, h = points.agg(F.count("*"), F.sum("height")).first()
    assert all(r.n == n and abs(r.height_sum - h) < 1e-6 for r in rows)


def test_histogram_counts_add_up(spark, data_dir):
    cities = ingest.load_cities(tables.city_lines(spark, f"{data_dir}/odd"))
    hist = stats.population_histogram(cities, 10)
    assert hist.agg(F.sum("n")).first()[0] == cities.where("population >= 0").count()
    places = stats.max_population_by_place(cities)
    dedup = stats.deduplicated_histogram(cities, 10)
    assert dedup.agg(F.sum("n")).first()[0] == places.count()


def test_deduplication_is_idempotent(spark, data_dir):
    cities = ingest.load_cities(tables.city_lines(spark, f"{data_dir}/odd"))
    once = stats.max_population_by_place(cities)
    twice = stats.max_population_by_place(once.withColumn("country", F.lit("x")))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = tables.city_lines(spark, f"{data_dir}/sf0.01")
    a = layers.country_layer(ingest.valid_cities(ingest.load_cities(lines)))
    b = layers.country_layer(ingest.valid_cities(ingest.load_cities(lines.repartition(13))))
    rows_a = {r.country: r for r in a.collect()}
    rows_b = {r.country: r for r in b.collect()}
    assert rows_a.keys() == rows_b.keys()
    for k, r in rows_a.items():
        assert r.population == rows_b[k].population
        assert abs(r.latitude - rows_b[k].latitude) < 1e-9


def test_rejects_and_valid_rows_partition_the_input(spark, data_dir):
    root = f"{data_dir}/odd"
    cities = ingest.load_cities(tables.city_lines(spark, root))
    assert (ingest.valid_cities(cities).count() + ingest.city_rejects(cities).count()
            == cities.count())
    points = ingest.load_elevation(tables.dem_lines(spark, root))
    assert (ingest.valid_elevation(points).count() + ingest.elevation_rejects(points).count()
            == points.count())


def test_distinct_populated_lines_are_idempotent(spark, data_dir):
    lines = ingest.drop_header(tables.city_lines(spark, f"{data_dir}/odd"))
    once = stats.distinct_populated_lines(lines)
    twice = stats.distinct_populated_lines(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
