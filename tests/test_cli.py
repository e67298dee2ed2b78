"""The command-line runner and the stored-layer readers."""

import os

import pytest

from geoheat.__main__ import main
from geoheat.plans import layers, stored
from geoheat.session import OUTPUT_DIR_CONF
from geoheat.sources.tables import read_stored


@pytest.fixture(autouse=True)
def keep_output_setting(spark):
    """The runner sets the output folder on the shared session; put it back."""
    before = spark.conf.get(OUTPUT_DIR_CONF, None)
    yield
    if before is None:
        spark.conf.unset(OUTPUT_DIR_CONF)
    else:
        spark.conf.set(OUTPUT_DIR_CONF, before)


def test_query_command_writes_rows(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    main(["query", "country_layer", "--input", root, "--output", scratch_dir,
          "--conf", "spark.sql.shuffle.partitions=4"])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    written = read_stored(spark, f"{scratch_dir}/country_layer")
    assert written.count() == layers.country_layer(spark, root).count()


def test_build_commands_write_tables(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    main(["city-layers", "--input", root, "--output", scratch_dir])
    main(["pyramid", "--input", root, "--output", scratch_dir])
    names = set(os.listdir(scratch_dir))
    assert {"cities_all", "cities_country", "cities_region", "cities_city", "layer_cells",
            "elevation_1", "elevation_2", "elevation_3", "grid_cells"} <= names


def test_build_command_writes_every_table(spark, data_dir, scratch_dir):
    main(["build", "--input", f"{data_dir}/sf0.001", "--output", scratch_dir])
    names = set(os.listdir(scratch_dir))
    assert {"cities_all", "cities_rejected", "elevation_1", "elevation_rejected",
            "layer_cells", "grid_cells"} <= names


def test_text_command_reads_raw_files(spark, scratch_dir):
    # A made-up city file in Latin-1.
    folder = f"{scratch_dir}/text"
    os.makedirs(folder)
    with open(f"{folder}/c.csv", "w", encoding="iso-8859-1") as f:
        f.write("Country,City,AccentCity,Region,Population,Latitude,Longitude\n"
                "aa,b,Bé,01,5,1.0,2.0\n")
    main(["city-layers", "--text", folder, "--encoding", "iso-8859-1",
          "--output", f"{scratch_dir}/out"])
    assert read_stored(spark, f"{scratch_dir}/out/cities_all").count() == 1


def test_stored_layers_by_dataset_and_level(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert stored.read_stored_layer(spark, root).columns == [
        "row_key", "latitude", "longitude", "hauteur"]
    assert stored.read_stored_layer(spark, root, "cities", 1).columns == [
        "row_key", "pays", "population", "latitude", "longitude"]
    assert stored.read_stored_layer(spark, root, "cities", 3).columns[1] == "city"
    assert stored.read_stored_layer(spark, root, "elevation", 1).count() > 0
