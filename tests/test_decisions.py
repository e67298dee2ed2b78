"""Edge cases: headers anywhere, special numbers, empty names, 64-bit sums,
place keys, histogram files, numeric maxima and field output."""

import pytest
from pyspark.sql import functions as F

from geoheat.functions.numbers import population_bucket
from geoheat.operators import ingest, markers, stats
from geoheat.plans.cities import write_fields, write_histogram
from tests.helpers import as_set, city_lines, dem_lines

HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"

# Every city and elevation line below is made up for the test.


def test_header_is_dropped_wherever_it_occurs(spark):
    # Made-up lines with a second header in the middle of the file.
    lines = city_lines(spark, [HEADER, "aa,b,B,01,5,1.0,2.0", HEADER, "aa,c,C,01,7,1.0,2.0"])
    assert ingest.load_cities(lines).count() == 2
    assert tuple(stats.city_counters(ingest.load_cities(lines)).first()) == (2, 2, 12)
    assert ingest.drop_header(lines).count() == 2


def test_special_numbers_are_missing_but_minus_one_height_is_kept(spark):
    points = ingest.load_elevation(dem_lines(spark, [
        "1.0,2.0,-1", "1.0,2.0,Infinity", "NaN,2.0,5", "1.0,2.0,-32768", "1.0,2.0,1e3",
        "1.0,2.0,0x1p3", "1.0,2.0,1d", "1.0,2.0,1e400"]))
    heights = [r.height for r in points.collect()]
    assert heights == [-1.0, None, 5.0, -32768.0, 1000.0, None, None, None]
    # Kept: -1, -32768 and 1e3; the row with a NaN latitude is dropped.
    assert ingest.valid_elevation(points).count() == 3


def test_population_of_minus_one_leaves_the_map_but_other_negatives_stay(spark):
    lines = city_lines(spark, ["aa,b,B,01,-1,1.0,2.0", "aa,c,C,01,-2,1.0,2.0"])
    assert as_set(ingest.valid_cities(ingest.load_cities(lines)), "population") == {(-2,)}


def test_empty_names_are_rejected_with_their_reason(spark):
    lines = city_lines(spark, [",b,B,01,5,1.0,2.0", "aa,,B,01,5,1.0,2.0", "aa,b,B,,5,1.0,2.0",
                               "aa,b,,01,5,1.0,2.0"])
    cities = ingest.load_cities(lines)
    assert ingest.valid_cities(cities).count() == 1
    assert sorted(r.reason for r in ingest.city_rejects(cities).collect()) == [
        "city", "country", "region"]


def test_sums_do_not_wrap_at_32_bits(spark):
    lines = city_lines(spark, ["aa,b,B,01,2000000000,1.0,2.0", "aa,c,C,01,2000000000,1.0,2.0"])
    cities = ingest.load_cities(lines)
    assert as_set(stats.population_by_country(cities), "population") == {(4000000000,)}
    assert stats.city_counters(cities).first().total_pop == 4000000000


def test_places_compare_coordinates_as_numbers(spark):
    lines = city_lines(spark, ["aa,x,X,01,5,1.0,2.0", "bb,x,X,02,9,1.00,2.0",
                               "aa,x,X,01,3,,2.0", "aa,x,X,01,4,n/a,2.0"])
    places = stats.max_population_by_place(ingest.load_cities(lines))
    assert as_set(places, "latitude", "population") == {(1.0, 9), (None, 4)}


def test_fragments_must_be_positive(spark):
    with pytest.raises(ValueError):
        population_bucket(F.col("p"), 0)


def test_histogram_file_has_one_heading_and_true_extremes(spark, scratch_dir):
    lines = city_lines(spark, ["aa,b,B,01,21,1.0,2.0", "aa,c,C,01,29,1.0,3.0",
                               "aa,d,D,01,5,1.0,4.0", "aa,e,E,01,100,1.0,5.0"])
    hist = stats.population_histogram(ingest.load_cities(lines), 10)
    write_histogram(hist, f"{scratch_dir}/h")
    text = [r.value for r in spark.read.text(f"{scratch_dir}/h").collect()]
    assert text[0].startswith("bucket\t")
    assert sum(1 for t in text if t.startswith("bucket")) == 1
    # Buckets in text order: 100 before 20 before 5.
    assert text[1:] == ["100\t1\t100\t100\t100", "20\t2\t25\t29\t21", "5\t1\t5\t5\t5"]


def test_layer_maximum_is_numeric(spark):
    layer = spark.createDataFrame([(9,), (10,)], "population bigint")
    assert markers.layer_max(layer).first().max_population == 10
    got = {r.population: r.colour_class for r in markers.markers(layer).collect()}
    assert got == {10: 5, 9: 5}


def test_fields_are_written_once_per_line(spark, scratch_dir):
    lines = city_lines(spark, ["a,b,,", "", ",,"])
    write_fields(ingest.split_fields(lines), f"{scratch_dir}/f")
    text = sorted(r.value for r in spark.read.text(f"{scratch_dir}/f").collect())
    assert len(text) == 3
    assert "cities/t/cities-00000.csv\t1\ta\tb" in text
