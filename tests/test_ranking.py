"""Gap-free numbering, thinning and top-K against brute force."""

import random

from pyspark.sql import functions as F

from geoheat.operators import ranking
from tests.helpers import plan_text


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(11)
    numbered = ranking.number_rows(df, ["k", "id"])
    got = sorted((r.ordinal, r.k, r.id) for r in numbered.collect())
    expected = sorted(rows, key=lambda r: (r[1], r[2]))
    assert [o for o, _, _ in got] == list(range(len(rows)))
    assert [(k, i) for _, k, i in got] == [(r[1], r[2]) for r in expected]


def test_number_rows_restarts_per_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "z"]), rng.random()) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    numbered = ranking.number_rows(df, ["v"], partition_by=["g"])
    for g in ("x", "y", "z"):
        mine = sorted((r.v, r.ordinal) for r in numbered.where(F.col("g") == g).collect())
        assert [o for _, o in mine] == list(range(len(mine)))


def test_number_rows_in_scan_order_is_gap_free(spark, scratch_dir):
    spark.range(1000).repartition(5).write.parquet(f"{scratch_dir}/t")
    numbered = ranking.number_rows(spark.read.parquet(f"{scratch_dir}/t"), order=[])
    assert sorted(r.ordinal for r in numbered.collect()) == list(range(1000))


def test_thin_keeps_even_positions(spark):
    df = spark.createDataFrame([(c,) for c in "qwertyuiopasdfg"], "c string")
    kept = sorted(r.c for r in ranking.thin_layer(df, ["c"], 2).collect())
    assert kept == sorted("qwertyuiopasdfg")[::2]


def test_top_k_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randint(-5, 40), rng.choice(["A", "b", "Ç", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "population bigint, accent_city string")
    got = [tuple(r) for r in ranking.top_k_cities(df, 10).collect()]
    best = {}
    for p, name in rows:
        if name is not None and (p not in best or best[p] is None or name.encode() > best[p].encode()):
            best[p] = name
        best.setdefault(p, None)
    expected = sorted(best.items())[-10:]
    assert got == expected
    got_rows = [tuple(r) for r in ranking.top_k_cities(df, 10, ties="rows").collect()]
    ordered = sorted(rows, key=lambda r: (-r[0], 0 if r[1] is not None else 1,
                                          tuple(-b for b in r[1].encode()) if r[1] else ()))
    assert sorted(got_rows, key=str) == sorted(ordered[:10], key=str)


def test_top_k_bound_from_a_subset_keeps_the_result(spark, data_dir, scratch_dir):
    from geoheat.operators import ingest
    from geoheat.plans import cities as city_plans
    from geoheat.sources import tables
    lines = tables.city_lines(spark, f"{data_dir}/sf0.01")
    lines.repartition(5).write.parquet(f"{scratch_dir}/city_lines.parquet")
    split = tables.city_lines(spark, scratch_dir)
    typed = ingest.load_cities(split)
    subset = ingest.load_cities(spark.read.parquet(sorted(split.inputFiles())[0]))
    bounded = ranking.top_k_cities(typed, 10, bound_from=subset)
    plain = ranking.top_k_cities(typed, 10)
    assert [tuple(r) for r in bounded.collect()] == [tuple(r) for r in plain.collect()]
    assert "Subquery" in plan_text(bounded)
    registered = city_plans.top_k_cities(spark, scratch_dir)
    assert [tuple(r) for r in registered.collect()] == [tuple(r) for r in plain.collect()]
    # A subset with fewer than K distinct values drops nothing.
    tiny = typed.limit(3)
    assert [tuple(r) for r in ranking.top_k_cities(typed, 10, bound_from=tiny).collect()] == \
        [tuple(r) for r in plain.collect()]


def test_number_rows_with_known_group_count(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(500)], "g string, v int")
    numbered = ranking.number_rows(df, ["v"], partition_by=["g"], max_groups=2)
    for g in ("a", "b"):
        got = sorted((r.v, r.ordinal) for r in numbered.where(F.col("g") == g).collect())
        assert got == [(i, i) for i in range(500)]
