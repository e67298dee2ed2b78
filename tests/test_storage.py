"""Round trips through the writers and readers."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from geoheat.operators import cells as cell_ops
from geoheat.operators import ingest, layers
from geoheat.plans.elevation import build_pyramid
from geoheat.plans.layers import build_city_layers
from geoheat.sinks.files import write_json_lines, write_table, write_text
from geoheat.sources import tables
from geoheat.sources.tables import read_stored
from geoheat.sources.text import read_lines
from tests.helpers import as_set, city_lines


def test_text_refuses_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([(2, "b"), (1, None)], "k int, v string").orderBy("k")
    path = f"{scratch_dir}/t"
    write_text(df, path, sep=",", heading="k,v", single_file=True)
    assert [r.value for r in spark.read.text(path).collect()] == ["k,v", "1,", "2,b"]
    with pytest.raises(AnalysisException):
        write_text(df, path, sep=",")


def test_table_is_replaced_as_a_whole(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_table(spark.range(10), path)
    write_table(spark.range(3), path)
    assert sorted(r.id for r in read_stored(spark, path).collect()) == [0, 1, 2]


def test_stopped_write_leaves_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_table(spark.range(3), path)
    failing = spark.range(4).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(failing, path)
    assert read_stored(spark, path).count() == 3
    write_table(spark.range(5), path)
    assert read_stored(spark, path).count() == 5


def test_repeated_replacing_keeps_two_versions(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    for n in range(5):
        write_table(spark.range(n), path, keep=2)
    assert len(os.listdir(path)) == 2
    assert read_stored(spark, path).count() == 4


def test_read_lines_from_text_files(spark, scratch_dir):
    # Made-up city files, one in UTF-8 and one in Latin-1.
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write("Country,City,AccentCity,Region,Population,Latitude,Longitude\n"
                "aa,b,Bé,01,5,1.0,2.0\n")
    with open(f"{folder}/b.csv", "w", encoding="iso-8859-1") as f:
        f.write("cc,d,Dé,02,7,3.0,4.0\n")
    utf8 = read_lines(spark, f"{folder}/a.csv")
    assert ingest.load_cities(utf8).first().accent_city == "Bé"
    latin = read_lines(spark, f"{folder}/b.csv", encoding="iso-8859-1")
    assert latin.first().line == "cc,d,Dé,02,7,3.0,4.0"
    assert latin.first().file_name.endswith("b.csv")


def test_cells_round_trip(spark):
    # A made-up two-row layer with awkward numbers.
    layer = spark.createDataFrame(
        [("ROW0", "aa", 10000000, 1.0e-5, -2.29704313), ("ROW1", "bb", -3, 49.440575592720386, 0.0)],
        "row_key string, country string, population bigint, latitude double, longitude double")
    cells = cell_ops.to_cells(layer, "layer", {
        "pays": ("country", "text"), "population": ("population", "integer"),
        "latitude": ("latitude", "double"), "longitude": ("longitude", "double")})
    assert as_set(cells.where("qualifier = 'population'"), "value") == {("10000000",), ("-3",)}
    back = cell_ops.from_cells(cells, text=("pays",), numbers=("population", "latitude", "longitude"))
    assert as_set(back, "row_key", "pays", "population", "latitude", "longitude") == {
        ("ROW0", "aa", 1.0e7, 1.0e-5, -2.29704313), ("ROW1", "bb", -3.0, 49.440575592720386, 0.0)}


def test_point_json_round_trip(spark, scratch_dir):
    # Made-up layer rows, one without a population.
    rows = spark.createDataFrame([("ROW0", 1.0e7, 1.5, -2.25), ("ROW1", -7.9, 0.1, 3.0),
                                  ("ROW2", None, 1.0, 1.0)],
                                 "row_key string, population double, latitude double, longitude double")
    points = cell_ops.point_json(rows)
    got = {r.row_key: json.loads(r.json) for r in points.collect()}
    assert got == {"ROW0": {"pop": "10000000", "lat": "1.5", "lon": "-2.25"},
                   "ROW1": {"pop": "-7", "lat": "0.1", "lon": "3.0"}}
    write_json_lines(points, f"{scratch_dir}/j")
    assert spark.read.json(f"{scratch_dir}/j").count() == 2


def test_current_cells_pick_latest_version(spark):
    # Made-up cell versions, the newer one listed first.
    cells = spark.createDataFrame([
        ("t", "ROW0", "layer", "pays", "new", "2026-03-02 00:00:00"),
        ("t", "ROW0", "layer", "pays", "old", "2026-03-01 00:00:00"),
        ("t", "ROW0", "layer", "population", "", "2026-03-01 00:00:00")],
        "table_name string, row_key string, family string, qualifier string, value string, "
        "written_at string").withColumn("written_at", F.to_timestamp("written_at"))
    current = cell_ops.current_cells(cells)
    assert as_set(current, "qualifier", "value") == {("pays", "new"), ("population", "")}


def test_city_build_tables_and_cells_agree(spark, data_dir, scratch_dir):
    lines = tables.city_lines(spark, f"{data_dir}/sf0.001")
    out = f"{scratch_dir}/layers"
    built = build_city_layers(lines, out)
    valid = ingest.valid_cities(ingest.load_cities(lines))
    expected = layers.city_layers(valid)
    cols = ["level", "country", "region", "city", "population"]
    assert sorted(map(tuple, built.select(cols).collect()), key=str) == sorted(
        map(tuple, expected.select(cols).collect()), key=str)
    cells = read_stored(spark, f"{out}/layer_cells")
    per_table = cells.groupBy("table_name", "row_key").count()
    keys = per_table.groupBy("table_name").agg(F.count("*").alias("n"),
                                                F.max(F.expr("int(substr(row_key, 4))")).alias("m"))
    for r in keys.collect():
        assert r.m == r.n - 1, r
    country = cell_ops.from_cells(cells.where("table_name = 'cities_country'"),
                                  text=("pays",), numbers=("population", "latitude", "longitude"))
    stored = read_stored(spark, f"{out}/cities_country")
    assert as_set(country, "pays", "population", "latitude", "longitude") == {
        (r.country, float(r.population), r.latitude, r.longitude) for r in stored.collect()}
    # A second run replaces every table.
    build_city_layers(lines, out)
    assert read_stored(spark, f"{out}/cities_all").count() == valid.count()


def test_pyramid_build_cells_are_keyed_per_table(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch_dir}/grid"
    built = build_pyramid(tables.dem_lines(spark, root), tables.zoom_levels(spark, root), out)
    cells = read_stored(spark, f"{out}/grid_cells")
    for z in (1, 2, 3):
        table = read_stored(spark, f"{out}/elevation_{z}")
        n = table.count()
        assert built.where(F.col("zoom") == z).count() == n
        keys = cells.where(F.col("table_name") == f"elevation_{z}").select("row_key").distinct()
        assert keys.count() == n
        first = cell_ops.from_cells(
            cells.where((F.col("table_name") == f"elevation_{z}") & (F.col("row_key") == "ROW0")),
            numbers=("latitude", "longitude", "hauteur")).first()
        lowest = table.orderBy("cell_row", "cell_col").first()
        assert (first.latitude, first.longitude, first.hauteur) == (
            lowest.latitude, lowest.longitude, lowest.height_sum)


def test_stored_layers_are_read_by_dataset_and_level(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    build_city_layers(tables.city_lines(spark, root), scratch_dir)
    build_pyramid(tables.dem_lines(spark, root), tables.zoom_levels(spark, root), scratch_dir)
    assert "country" in tables.stored_layer(spark, scratch_dir, "cities", 1).columns
    assert tables.stored_layer(spark, scratch_dir, "elevation", 2).count() > 0
    with pytest.raises(ValueError):
        tables.stored_layer(spark, scratch_dir, "roads", 1)


def test_profile_reports_counters_from_the_same_scan(spark, data_dir, scratch_dir):
    from geoheat.operators import stats
    from geoheat.plans.cities import profile_cities
    lines = tables.city_lines(spark, f"{data_dir}/odd")
    distinct, counters = profile_cities(lines, f"{scratch_dir}/p")
    expected = stats.city_counters(ingest.load_cities(lines)).first().asDict()
    assert {k: counters[k] for k in expected} == expected
    written = [r.value for r in spark.read.text(f"{scratch_dir}/p").collect()]
    assert written == sorted(written, key=lambda t: t.encode())
    assert len(written) == distinct.count()
