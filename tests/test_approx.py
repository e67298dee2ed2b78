"""Approximate aggregates stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from geoheat.plans import cities, elevation


def test_distinct_cities_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r.country: r.n_cities for r in cities.approx_cities_per_country(spark, root).collect()}
    exact = {r.country: r.n for r in cities.load_cities(spark, root)
             .where("country is not null and city is not null")
             .groupBy("country").agg(F.countDistinct("city").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_deciles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = sorted(r.population for r in cities.valid_cities(spark, root).collect())
    n = len(values)
    for r in cities.approx_population_quantiles(spark, root).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.population]
        assert ranks, r
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_cell_medians_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cells = {}
    for p in elevation.assign_cell(spark, root).collect():
        cells.setdefault((p.cell_row, p.cell_col), []).append(p.height)
    for r in elevation.approx_grid_height_median(spark, root).collect():
        heights = sorted(cells[(r.cell_row, r.cell_col)])
        n = len(heights)
        assert r.n == n
        ranks = [i + 1 for i, h in enumerate(heights) if h == r.height_median]
        assert min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
