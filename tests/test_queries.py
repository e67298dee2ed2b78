"""Each query against the SQL text beside it, run on DuckDB over the same
tables: the small scale, and the odd copy with NULLs, repeats and
repeated keys."""

import inspect

import pytest

from geoheat.plans import cities, elevation, layers, places, stored, streams, terrain
from tests.compare import assert_same_rows, duckdb_rows

MODULES = (cities, layers, elevation, places, stored, streams, terrain)
STREAMS = {name for name, _ in inspect.getmembers(streams, inspect.isfunction)}


def _cases():
    cases = []
    for module in MODULES:
        for name in sorted(vars(module)):
            if not (name.isupper() and name.endswith("_SQL")):
                continue
            query = name[:-4].lower()
            fn = getattr(module, query, None)
            if callable(fn) and query not in {c[0] for c in cases}:
                cases.append((query, fn, getattr(module, name)))
    return cases


CASES = _cases()


def test_every_query_with_sql_is_checked():
    assert len(CASES) >= 60


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, scale, query, fn, sql):
    root = f"{data_dir}/{scale}"
    assert_same_rows(fn(spark, root), duckdb_rows(root, sql))


@pytest.mark.parametrize("query", ["country_layer", "elevation_pyramid", "points_in_boxes",
                                   "layer_json_feed", "top_k_cities"])
def test_query_matches_sql_larger(spark, data_dir, query):
    root = f"{data_dir}/sf0.01"
    _, fn, sql = next(c for c in CASES if c[0] == query)
    assert_same_rows(fn(spark, root), duckdb_rows(root, sql))
