"""The register of places and what is built on it, on small made-up rows."""

import datetime
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from geoheat.operators import areas, density, heights, larger, spellings, visible
from geoheat.operators.register import PLACE, PLACE_SCHEMA, city_register
from geoheat.schemas import CITY_LINES_SCHEMA, ZOOM_1, Zoom

POPULATED = PLACE_SCHEMA + ", population bigint"
DAY = datetime.datetime(2026, 1, 1)


def km(a, b):
    lat1, lat2 = math.radians(a.latitude), math.radians(b.latitude)
    h = (math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2)
         * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def rank(r):
    return (-r.population, r.country, r.region, r.city, r.latitude, r.longitude)


def places(spark, positions, population=lambda i: i + 1):
    rows = [("aa", "01", f"city{i}", float(lat), float(lon), population(i))
            for i, (lat, lon) in enumerate(positions)]
    return spark.createDataFrame(rows, POPULATED)


def crowded(spark, n=400, seed=5):
    """Places around the date line and a pole, some at one spot, of all sizes."""
    rng = random.Random(seed)
    around_line = [(rng.gauss(0, 0.4), (180 + rng.gauss(0, 0.4) + 180) % 360 - 180) for _ in range(n)]
    around_pole = [(90 - abs(rng.gauss(0, 0.5)), rng.uniform(-180, 180)) for _ in range(n // 2)]
    spots = around_line + around_pole + around_line[:20] + [(90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]
    return places(spark, spots, lambda i: 0 if i % 17 == 0 else int(10 ** rng.uniform(0, 6)))


def lines(spark, *rows):
    return spark.createDataFrame([("f.csv", n, line, DAY + datetime.timedelta(days=day))
                                  for n, line, day in rows], CITY_LINES_SCHEMA)


def test_register_keeps_the_last_usable_value_of_each_field(spark):
    found = city_register(lines(
        spark, (1, "Country,City,AccentCity,Region,Population,Latitude,Longitude", 0),
        (2, "aa,x,X,01,10,1.0,2.0", 0), (3, " AA,x,,01,30,1.00,2", 1), (4, "aa,x,Y,01,-5,1.0,2.0", 2),
        (5, "aa,y,,01,,-0.0,0.0", 0), (6, "aa,z,Z,01,1,90.5,0", 0), (7, " ,z,Z,01,1,9,0", 0)))
    assert {(r.city, r.accent_city, r.population, r.population_loaded_at) for r in found.collect()} == {
        ("x", "Y", 30, DAY + datetime.timedelta(days=1)), ("y", None, None, None)}


def test_loading_a_file_again_changes_nothing(spark):
    first = [(2, "aa,x,X,01,10,1.0,2.0", 0), (3, "aa,x,X2,01,20,1.0,2.0", 1)]
    again = [(2, "aa,x,X,01,10,1.0,2.0", 5)]
    once, twice = city_register(lines(spark, *first)), city_register(lines(spark, *first, *again))
    assert once.collect() == twice.collect()
    assert once.first().population == 20


def test_nearest_height_across_the_date_line_and_a_pole(spark):
    towns = places(spark, [(0, 179.99), (89.98, 0), (10, 10), (20, 20)])
    points = spark.createDataFrame(
        [(0.0, -179.99, 5.0), (0.0, -179.99, 4.0), (0.0, 179.9, 9.0), (89.98, 179.0, 7.0),
         (10.0, 10.001, 1.0), (10.0, 9.0, 2.0), (20.2, 20.0, 3.0)],
        "latitude double, longitude double, height double")
    found = {r.city: (r.height, r.distance_km) for r in heights.nearest_heights(towns, points).collect()}
    assert {c: h for c, (h, _) in found.items()} == {"city0": 4.0, "city1": 7.0, "city2": 1.0}
    assert found["city0"][1] == pytest.approx(2.224, abs=0.001)


def test_nearest_heights_match_a_full_search(spark):
    towns = crowded(spark, 100).drop("population")
    rng = random.Random(3)
    points = spark.createDataFrame(
        [(rng.gauss(0, 0.4), (360 + rng.gauss(0, 0.4)) % 360 - 180, float(rng.randrange(5)))
         for _ in range(300)], "latitude double, longitude double, height double")
    want, measured = {}, points.collect()
    for t in towns.collect():
        distance, height = min((round(km(t, p), 9), p.height) for p in measured)
        if distance <= 10:
            want[tuple(t)] = (height, pytest.approx(distance, abs=1e-6))
    got = {tuple(r[c] for c in PLACE): (r.height, r.distance_km)
           for r in heights.nearest_heights(towns, points).collect()}
    assert got == want


def test_places_far_from_all_points_are_left_out_of_the_search(spark, monkeypatch):
    towns = places(spark, [(0, 0), *((40, i) for i in range(30))])
    points = spark.createDataFrame([(0.0, 0.05, 3.0)], "latitude double, longitude double, height double")
    searched, near = [], heights.with_near_cubes

    def counted(df, side, reach):
        searched.append(df.count())
        return near(df, side, reach)

    monkeypatch.setattr(heights, "with_near_cubes", counted)
    assert [r.city for r in heights.nearest_heights(towns, points).collect()] == ["city0"]
    assert searched[-1] == 1


def plain_areas(rows):
    """Number of places and population by main place, linking every pair near enough."""
    above = list(range(len(rows)))

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if km(rows[i], rows[j]) <= 25:
            above[top(i)] = top(j)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(top(i), []).append(r)
    return {min(g, key=rank).city: (len(g), sum(r.population for r in g)) for g in groups.values()}


@pytest.mark.parametrize("kind", ["crowded", "chain", "empty"])
def test_urban_areas_match_linking_every_pair(spark, kind):
    if kind == "crowded":
        towns = crowded(spark)
    elif kind == "chain":  # 60 places 24 km apart across the date line, and a gap of 26 km
        step = math.degrees(24 / 6371)
        ends = 170 + 59 * step + math.degrees(26 / 6371)
        towns = places(spark, [(0, (170 + i * step + 180) % 360 - 180) for i in range(60)]
                       + [(0, (ends + 180) % 360 - 180)])
    else:
        towns = places(spark, [(0, 0)]).where("false")
    got = {r.city: (r.n_places, r.population) for r in areas.urban_areas(towns).collect()}
    assert got == plain_areas(towns.collect())


@pytest.mark.parametrize("n", [0, 250])
def test_visible_places_match_the_one_by_one_order(spark, n):
    towns = crowded(spark, n) if n else places(spark, [(0, 0)]).where("false")
    kept = []
    for r in sorted(towns.collect(), key=rank):
        if all(km(r, k) * 1000 >= 20 * (math.sqrt(r.population) + math.sqrt(k.population)) for k in kept):
            kept.append(r)
    assert {r.city for r in visible.visible_places(towns).collect()} == {r.city for r in kept}


@pytest.mark.parametrize("kind", ["crowded", "one spot", "two rings", "empty"])
def test_nearest_larger_places_match_a_full_search(spark, kind):
    if kind == "crowded":
        towns = crowded(spark, 200)
    elif kind == "one spot":  # names neither follow nor oppose the populations
        towns = places(spark, [(5, 5)] * 40 + [(5, 6)], lambda i: i * 7 % 20)
    elif kind == "two rings":  # many equal distances, from the poles too
        towns = places(spark, [(lat, lon) for lat in (90, 60, -60, -90) for lon in range(-180, 181, 45)],
                       lambda i: i // 9 % 3)
    else:
        towns = places(spark, [(0, 0)]).where("false")
    rows = towns.collect()
    got = {r.city: r for r in larger.nearest_larger(towns).collect()}
    assert len(got) == len(rows)
    for r in rows:
        above = [(round(km(r, o), 6), *[o[c] for c in PLACE], o.population)
                 for o in rows if o.population > r.population]
        own = got[r.city]
        if not above:
            assert own.larger_city is None and own.distance_km is None
            continue
        assert (round(own.distance_km, 6), *[own[f"larger_{c}"] for c in PLACE],
                own.larger_population) == min(above)


def test_spellings_find_every_single_error(spark):
    name = "norvik"
    typed = {name[:i] + name[i + 1:] for i in range(6)} | {
        name[:i] + c + name[i + skip:] for i in range(7) for c in "xé" for skip in (0, 1)} | {
        name[:i] + name[i + 1] + name[i] + name[i + 2:] for i in range(5)} | {f"  {name.upper()} "}
    wrong = ["norv", "ronvki", "nxrvxk", "", "   ", None]
    rows = [(i, n, 0.0, -179.99, 5) for i, n in enumerate([*sorted(typed), *wrong])]
    rows += [(900, name, 1.0, 179.99, 5), (901, name, None, 0.0, None), (902, name, 95.5, 179.99, 1)]
    census = spark.createDataFrame(
        rows, "place_id bigint, name string, latitude double, longitude double, population bigint")
    register = spark.createDataFrame([("aa", "01", name, 0.0, 179.99, 7)], POPULATED)
    got = {r.place_id: r.errors for r in spellings.match_places(census, register).collect()}
    assert len(got) == len(rows)
    for i, n, *_ in rows:
        fits = i < len(typed)
        assert got[i] == ((0 if n.strip().lower() == name else 1) if fits else None), n


def one_error_apart(a, b):
    """0, 1 or None, by trying every typing error."""
    if a == b:
        return 0
    letters = set(b) | {"x"}
    changed = {a[:i] + a[i + 1:] for i in range(len(a))} | {
        a[:i] + c + a[i + skip:] for i in range(len(a) + 1) for c in letters for skip in (0, 1)} | {
        a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return 1 if b in changed else None


def test_short_names_meet_as_in_a_full_search(spark):
    names = ["".join(n) for k in range(1, 6) for n in itertools.product("aé", repeat=k)]
    census = [(i, n, 5.0, 5.0, None) for i, n in enumerate([*names, None, " "])]
    known = [("aa", str(i), n, 5.0, 5.0, i) for i, n in enumerate([*names[::3], " ", None])]
    register = spark.createDataFrame(known, POPULATED)
    got = spellings.match_places(spark.createDataFrame(
        census, "place_id bigint, name string, latitude double, longitude double, population bigint"),
        register).collect()
    assert len(got) == len(census)
    for r in got:
        name = (census[r.place_id][1] or "").strip()
        fits = [(errors, *known_place[:3]) for known_place in known if name and known_place[2] is not None
                and (errors := one_error_apart(name, known_place[2].strip())) is not None]
        assert (r.errors, r.country, r.region, r.city) == min(fits, default=(None,) * 4), name


def test_a_long_name_is_looked_up_no_more_often_than_a_short_one(spark):
    names = spark.createDataFrame([("ur",), ("llanfairpwllgwyngyll",)], "name string")
    for lengths_off in ((0,), (-1, 0, 1)):
        parts = spellings.spellings(F.col("name"), lengths_off)
        assert {r.n for r in names.select(F.size(parts).alias("n")).collect()} == {2 * len(lengths_off)}


def test_density_keeps_everybody(spark):
    zooms = [ZOOM_1, Zoom(3, 5.625, 11.25, 32, 32, "elevation_3")]
    towns = places(spark, [(0, 179.9), (90, -180), (-90, 180), (45, 7)], lambda i: 16 * (i + 1))
    rows = density.population_density(towns, zooms).collect()
    for z in zooms:
        assert sum(r.population for r in rows if r.zoom == z.zoom) == 160
    cells = {(r.cell_row, r.cell_col): r.population for r in rows if r.zoom == 1}
    assert cells[64, 127] == 4 and cells[64, 0] == 2 and cells[65, 0] == 1
    assert cells[127, 0] == 32 * 3 / 8  # its own quarter, and the eighth from beyond the pole
