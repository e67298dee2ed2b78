"""Streams over files arriving in several batches, stopped and restarted
from their checkpoints, end with the batch results."""

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from geoheat.operators import cells as cell_ops
from geoheat.operators import grid, ingest, layers, ranking, stats
from geoheat.schemas import CITY_LINES_SCHEMA, DEM_LINES_SCHEMA, LAYER_CELLS_SCHEMA
from geoheat.sources import tables
from geoheat.sources.tables import read_stored
from geoheat.streaming import jobs


def _split_into(df, folder, start, parts):
    """Write rows as ``parts`` numbered files, from file ``start`` on."""
    pieces = df.randomSplit([1.0] * parts, seed=5)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{folder}/batch-{start + i:03d}")


@pytest.fixture
def arriving(spark, data_dir, scratch_dir):
    """Run a stream over files that arrive in two waves, restarting between."""
    def go(table, schema, start_job):
        df = tables.read_table(spark, f"{data_dir}/sf0.01", table)
        first, second = df.randomSplit([0.5, 0.5], seed=3)
        folder = f"{scratch_dir}/in"
        checkpoint = f"{scratch_dir}/checkpoint"
        out = f"{scratch_dir}/out"
        _split_into(first, folder, 0, 3)
        stream = tables.stream_folder(spark, f"{folder}/*", schema, max_files_per_trigger=1)
        start_job(stream, out, checkpoint)
        _split_into(second, folder, 3, 3)
        stream = tables.stream_folder(spark, f"{folder}/*", schema, max_files_per_trigger=1)
        start_job(stream, out, checkpoint)
        return df, out
    return go


def _close(a, b):
    return a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(b)))


def _same(rows_a, rows_b):
    a = sorted(map(tuple, rows_a), key=str)
    b = sorted(map(tuple, rows_b), key=str)
    return len(a) == len(b) and all(all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(a, b))


def test_city_layers_stream(spark, arriving):
    lines, out = arriving("city_lines", CITY_LINES_SCHEMA, jobs.run_city_layers)
    got = jobs.published_city_layers(spark, out)
    expected = layers.city_layers(ingest.valid_cities(ingest.load_cities(lines))).where(
        "level <> 'all'")
    assert _same(got.collect(), expected.select(got.columns).collect())


def test_pyramid_stream(spark, data_dir, arriving):
    zooms = tables.zoom_list(tables.zoom_levels(spark, f"{data_dir}/sf0.01"))
    lines, out = arriving("dem_lines", DEM_LINES_SCHEMA,
                          lambda s, o, c: jobs.run_pyramid(s, zooms, o, c))
    got = jobs.published_pyramid(spark, zooms, out)
    expected = grid.pyramid(ingest.valid_elevation(ingest.load_elevation(lines)), zooms)
    assert _same(got.collect(), expected.select(got.columns).collect())


def test_counters_stream(spark, arriving):
    lines, out = arriving("city_lines", CITY_LINES_SCHEMA, jobs.run_city_counters)
    got = read_stored(spark, out).first()
    assert tuple(got) == tuple(stats.city_counters(ingest.load_cities(lines)).first())


def test_top_k_stream(spark, arriving):
    lines, out = arriving("city_lines", CITY_LINES_SCHEMA, jobs.run_top_k)
    got = [tuple(r) for r in jobs.published_top_k(spark, out).collect()]
    expected = [tuple(r) for r in ranking.top_k_cities(ingest.load_cities(lines), 10).collect()]
    assert got == expected


def test_cells_stream_keeps_latest_version(spark, arriving, scratch_dir):
    cells, out = arriving("layer_cells", LAYER_CELLS_SCHEMA, jobs.run_current_cells)
    got = jobs.published_cells(spark, out)
    assert _same(got.collect(), cell_ops.current_cells(cells).select(got.columns).collect())


def test_cells_stream_ignores_late_older_versions(spark, scratch_dir):
    # Made-up cell writes: a newer value first, then an older one arriving late.
    t = datetime.datetime(2026, 3, 1)
    newer = [("t", "ROW0", "layer", "pays", "new", t + datetime.timedelta(days=1))]
    older = [("t", "ROW0", "layer", "pays", "old", t), ("t", "ROW1", "layer", "pays", "x", t)]
    folder, out, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    spark.createDataFrame(newer, LAYER_CELLS_SCHEMA).write.parquet(f"{folder}/a")
    jobs.run_current_cells(tables.stream_folder(spark, f"{folder}/*", LAYER_CELLS_SCHEMA), out,
                           checkpoint)
    spark.createDataFrame(older, LAYER_CELLS_SCHEMA).write.parquet(f"{folder}/b")
    jobs.run_current_cells(tables.stream_folder(spark, f"{folder}/*", LAYER_CELLS_SCHEMA), out,
                           checkpoint)
    got = {(r.row_key, r.value) for r in jobs.published_cells(spark, out).collect()}
    assert got == {("ROW0", "new"), ("ROW1", "x")}


def test_cells_stream_keeps_a_constant_number_of_versions(spark, scratch_dir):
    # Made-up writes: twenty files that each change the same cell.
    t = datetime.datetime(2026, 3, 1)
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for i in range(20):
        cell = ("t", "ROW0", "layer", "pays", str(i), t + datetime.timedelta(days=i))
        spark.createDataFrame([cell], LAYER_CELLS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i}")
    stream = tables.stream_folder(spark, f"{folder}/*", LAYER_CELLS_SCHEMA, max_files_per_trigger=1)
    jobs.run_current_cells(stream, out, f"{scratch_dir}/ck")
    assert [r.value for r in jobs.published_cells(spark, out).collect()] == ["19"]
    assert len(glob.glob(f"{out}/table_name=t/bucket=*/version=*")) == 2


@pytest.mark.parametrize("job", ["counters", "layers", "top_k", "cells"])
def test_stop_anywhere_then_restart(spark, data_dir, scratch_dir, job):
    import time
    table, schema = (("layer_cells", LAYER_CELLS_SCHEMA) if job == "cells"
                     else ("city_lines", CITY_LINES_SCHEMA))
    lines = tables.read_table(spark, f"{data_dir}/sf0.01", table)
    folder, out, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _split_into(lines, folder, 0, 6)
    start = {"counters": jobs.run_city_counters, "layers": jobs.run_city_layers,
             "top_k": jobs.run_top_k, "cells": jobs.run_current_cells}[job]
    stream = tables.stream_folder(spark, f"{folder}/*", schema, max_files_per_trigger=1)
    running = start(stream, out, checkpoint, once=False)
    deadline = time.time() + 120
    while time.time() < deadline and (running.lastProgress is None
                                      or running.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    running.stop()
    stream = tables.stream_folder(spark, f"{folder}/*", schema, max_files_per_trigger=1)
    start(stream, out, checkpoint)
    if job == "cells":
        got = jobs.published_cells(spark, out)
        assert _same(got.collect(), cell_ops.current_cells(lines).select(got.columns).collect())
        return
    cities = ingest.load_cities(lines)
    if job == "counters":
        assert tuple(read_stored(spark, out).first()) == tuple(stats.city_counters(cities).first())
    elif job == "layers":
        got = jobs.published_city_layers(spark, out)
        expected = layers.city_layers(ingest.valid_cities(cities)).where("level <> 'all'")
        assert _same(got.collect(), expected.select(got.columns).collect())
    else:
        got = [tuple(r) for r in jobs.published_top_k(spark, out).collect()]
        assert got == [tuple(r) for r in ranking.top_k_cities(cities, 10).collect()]
