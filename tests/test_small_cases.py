"""Hand-worked inputs with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from geoheat.functions.numbers import bucket_width, population_bucket
from geoheat.operators import grid, ingest, layers, markers, ranking, stats
from geoheat.schemas import Zoom
from tests.helpers import as_set, city_lines, dem_lines

# Made-up city lines with repeats, a tie, an empty population, bounds cases.
CITIES = [
    "Country,City,AccentCity,Region,Population,Latitude,Longitude",
    "aa,alpha,Alpha,01,2345,10.0,20.0",
    "aa,alpha,Alpha,01,2345,10.0,20.0",
    "aa,alpha,Alpha,01,2000,10.0,20.0",
    "aa,beta,Béta,02,150,14.0,24.0",
    "bb,alpha,Alpha,01,999,-30.0,-40.0",
    "bb,gamma,Gamma,03,2345,90.5,-50.0",
    "bb,delta,Delta,03,,1.0,1.0",
    "bb,eps,Eps,03,70,91.0,1.0",
    "cc,zeta,,04,0,5.0,5.0",
    "cc,eta,Eta,,15,7.0,7.0",
]


@pytest.fixture
def lines(spark):
    return city_lines(spark, CITIES)


@pytest.fixture
def cities(lines):
    return ingest.load_cities(lines)


def test_counters(cities, lines):
    assert tuple(stats.city_counters(cities).first()) == (9, 9, 10269)
    data = ingest.drop_header(lines)
    assert tuple(stats.ingest_counters(data).first()) == (10, 9, 10269)
    assert stats.distinct_populated_lines(data).count() == 8


def test_country_totals(cities):
    assert as_set(stats.cities_by_country(cities), "country", "n") == {
        ("aa", 4), ("bb", 4), ("cc", 2)}
    assert as_set(stats.population_by_country(cities), "country", "population") == {
        ("aa", 6840), ("bb", 3414), ("cc", 15)}


def test_places_and_histograms(cities):
    places = stats.max_population_by_place(cities)
    assert places.count() == 7
    assert as_set(places.where("city = 'alpha' and latitude = 10.0"), "population") == {(2345,)}
    hist = {r.bucket: tuple(r)[1:] for r in stats.population_histogram(cities, 10).collect()}
    assert hist[2000] == (4, 2258, 2345, 2000)
    assert {b for b, v in hist.items() if v[0] == 1} == {0, 10, 70, 100, 900}
    dedup = {r.bucket: tuple(r)[1:] for r in stats.deduplicated_histogram(cities, 10).collect()}
    assert dedup[2000] == (2, 2345, 2345, 2345)
    ordered = [r.bucket for r in ranking.sort_by_key_text(
        stats.population_histogram(cities, 10), "bucket").collect()]
    assert ordered == [0, 10, 100, 2000, 70, 900]


def test_top_k_ties(cities):
    top = [tuple(r) for r in ranking.top_k_cities(cities, 3).collect()]
    assert top == [(999, "Alpha"), (2000, "Alpha"), (2345, "Gamma")]
    rows = [tuple(r) for r in ranking.top_k_cities(cities, 3, ties="rows").collect()]
    assert rows == [(2345, "Alpha"), (2345, "Alpha"), (2345, "Gamma")]


def test_layers(cities):
    valid = ingest.valid_cities(cities)
    assert valid.count() == 7
    assert as_set(layers.country_layer(valid), "country", "population", "latitude",
                  "longitude") == {("aa", 6840, 11.0, 21.0), ("bb", 3344, 30.25, -45.0),
                                   ("cc", 0, 5.0, 5.0)}
    region = layers.region_layer(valid)
    assert region.count() == 4
    assert as_set(region.where("region = '01'"), "population", "latitude", "longitude") == {
        (7689, 0.0, 5.0)}
    city = layers.city_layer(valid)
    assert as_set(city.where("city = 'alpha'"), "population", "latitude", "longitude") == {
        (7689, 0.0, 5.0)}
    thinned = ranking.thin_layer(city, ["city"], 2)
    assert sorted(r.city for r in thinned.collect()) == ["alpha", "gamma"]
    classes = markers.with_colour_class(layers.country_layer(valid))
    assert as_set(classes, "country", "colour_class") == {("aa", 5), ("bb", 3), ("cc", 1)}


def test_layers_joined_from_totals_equal_one_aggregate(cities):
    valid = ingest.valid_cities(cities)
    sums = valid.groupBy("country").agg(F.sum("latitude").alias("total"))
    counts = valid.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    lat = stats.mean_from_totals(sums, counts, "country", out="latitude").select(
        "country", "latitude")
    pop = valid.groupBy("country").agg(F.sum("population").alias("population"))
    joined = stats.combine_measures([pop, lat], "country")
    expected = layers.country_layer(valid).select("country", "population", "latitude")
    assert as_set(joined, "country", "population", "latitude") == as_set(
        expected, "country", "population", "latitude")


# Made-up malformed lines; none may raise an error.
MALFORMED = ["aa,short", "", "aa,x,X,01,n/a,1.0,2.0", "aa,x,X,01,12.5,1.0,2.0",
             "aa,x,X,01,5,NaN,2.0", "aa,x,X,01,5,1.0,", "aa,x,X,01,-7,1.0,2.0",
             "aa,x,X,01, 840 ,1e1,2.0", ",,,,,,", "aa,x,\"Quoted, Name\",01,5,1.0,2.0"]


def test_malformed_lines(spark):
    lines = city_lines(spark, MALFORMED)
    rows = ingest.load_cities(lines).collect()
    assert len(rows) == len(MALFORMED)
    short, empty, na, frac, nan, nolon, neg, spaced, commas, quoted = rows
    assert short.country == "aa" and short.city == "short" and short.population is None
    assert all(v is None for v in empty)
    assert na.population is None and frac.population is None
    assert nan.latitude is None and nan.population == 5
    assert nolon.longitude is None
    assert spaced.population == 840 and spaced.latitude == 10.0
    assert all(v is None for v in commas)
    assert quoted.accent_city == '"Quoted' and quoted.region == ' Name"'
    assert quoted.population == 1
    counters = stats.ingest_counters(ingest.drop_header(lines)).first()
    assert counters.n_lines == len(MALFORMED)
    # Lines with seven fields and a fifth: n/a, 12.5, 5 (NaN), -7, ' 840 ', and the
    # quoted line, whose comma shifts its fields so that the fifth is '01'.
    assert counters.n_given == 6
    assert counters.sum_values == 5 - 7 + 840 + 1
    places = stats.max_population_by_place(ingest.load_cities(lines))
    # At (x, 1.0, 2.0) only -7 is readable; the line without a longitude is left out.
    assert as_set(places.where("city = 'x' and latitude = 1.0"), "population") == {(0,)}
    neg_place = stats.max_population_by_place(ingest.load_cities(city_lines(spark, [MALFORMED[6]])))
    assert neg_place.first().population == 0
    assert stats.population_histogram(ingest.load_cities(city_lines(
        spark, [MALFORMED[6]])), 10).count() == 0


def test_fields_split_like_a_plain_string_split(spark):
    lines = city_lines(spark, ["a,,b,,", "", ",,,", "a", ",a"])
    got = [(r.fields, r.n_fields) for r in ingest.split_fields(lines).orderBy("line_no").collect()]
    assert got == [(["a", "", "b"], 3), ([""], 1), ([], 0), (["a"], 1), (["", "a"], 2)]
    tokens = ingest.explode_tokens(ingest.split_fields(lines))
    assert tokens.count() == 3 + 1 + 0 + 1 + 2


# Made-up elevation lines: a point on a grid line, out-of-range and void rows.
ELEVATION = ["0.5,1.0,100", "1.0,2.0,50", "2.0,1.0,10", "-0.5,-1.0,-20", "0.0,1.0,7",
             "45.5,90.5,-1", "90.0,0.0,5", "10.0,180.0,5", "10.0,10.0,void"]
ZOOMS = [Zoom(1, 1.40625, 2.8125, 128, 128, "elevation_1"),
         Zoom(2, 2.8125, 5.625, 64, 64, "elevation_2"),
         Zoom(3, 5.625, 11.25, 32, 32, "elevation_3")]


def test_elevation_pyramid(spark):
    points = ingest.valid_elevation(ingest.load_elevation(dem_lines(spark, ELEVATION)))
    assert points.count() == 6
    got = as_set(grid.pyramid(points, ZOOMS), "zoom", "cell_row", "cell_col", "height_sum", "n")
    assert got == {
        (1, 63, 63, -20.0, 1), (1, 64, 64, 157.0, 3), (1, 65, 64, 10.0, 1), (1, 96, 96, -1.0, 1),
        (2, 31, 31, -20.0, 1), (2, 32, 32, 167.0, 4), (2, 48, 48, -1.0, 1),
        (3, 15, 15, -20.0, 1), (3, 16, 16, 167.0, 4), (3, 24, 24, -1.0, 1)}
    centre = grid.pyramid(points, ZOOMS).where("zoom = 1 and cell_row = 64 and cell_col = 64")
    assert as_set(centre, "latitude", "longitude") == {(0.703125, 1.40625)}
    box = grid.within_box(points, 0.0, 1.40625, 0.0, 2.8125)
    # The point at latitude 0.0 is in cell (64, 64) but on the box's edge.
    assert as_set(box, "height") == {(100.0,), (50.0,)}


def test_pyramid_without_nesting_matches_direct(spark):
    points = ingest.valid_elevation(ingest.load_elevation(dem_lines(spark, ELEVATION)))
    odd = [ZOOMS[0], Zoom(5, 3.0, 7.0, 60, 52, "elevation_x")]
    rows = as_set(grid.pyramid(points, odd), "zoom", "cell_row", "cell_col", "n")
    expected = {}
    for p in points.collect():
        key = (5, min(math.floor((p.latitude + 90) / 3.0), 59),
               min(math.floor((p.longitude + 180) / 7.0), 51))
        expected[key] = expected.get(key, 0) + 1
    assert {r for r in rows if r[0] == 5} == {(*k, n) for k, n in expected.items()}


@pytest.mark.parametrize("p,fragments,width,bucket", [
    (2345, 10, 1000, 2000), (2345, 20, 500, 2000), (1000, 10, 1000, 1000), (999, 3, 333, 999),
    (15, 5, 20, 0), (150, 5, 200, 0), (70, 15, 6, 66), (100, 15, 66, 66), (7, 20, 0, 0),
    (0, 10, 1, 0), (1500000000, 10, 1000000000, 1000000000),
    (9223372036854775807, 10, 1000000000000000000, 9000000000000000000)])
def test_bucket_values(spark, p, fragments, width, bucket):
    row = spark.range(1).select(
        bucket_width(F.lit(p).cast("bigint"), fragments).cast("bigint").alias("w"),
        population_bucket(F.lit(p).cast("bigint"), fragments).alias("b")).first()
    assert (row.w, row.b) == (width, bucket)


def test_colour_classes_edges(spark):
    # Made-up layers: all zero, then a negative, a middle and a top value.
    # With an all-zero layer no value is below a threshold of 0: every point is class 5.
    layer = spark.createDataFrame([(0,), (0,)], "population bigint")
    assert {r.colour_class for r in markers.markers(layer).collect()} == {5}
    layer = spark.createDataFrame([(-5,), (50,), (100,)], "population bigint")
    got = {r.population: (r.colour_class, r.colour, r.radius) for r in markers.markers(layer).collect()}
    assert got[-5] == (1, "#7CF790", 0.0)
    assert got[100] == (5, "#F70000", 200.0)
    assert got[50][0] == 3
    for classes in range(1, 6):
        top = markers.with_colour_class(layer, classes=classes).where("population = 100")
        assert top.first().colour_class == classes
