"""The streaming jobs: city layers, elevation pyramid, counters, top-K and
the stored cell table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators import cells as cell_ops
from geoheat.operators import grid, ingest, layers, ranking, stats
from geoheat.schemas import CITY_TABLES, LAYER_CELLS_SCHEMA, Zoom
from geoheat.sinks.files import write_table
from geoheat.sources.tables import hadoop_folder, read_stored
from geoheat.streaming.common import (NOTHING_STORED, VERSION, read_latest_version, run,
                                      write_version)

TOP_K_SCHEMA = "population bigint, accent_city string"
# The stored cell table, with its partition columns typed explicitly so a
# table name that looks like a number stays text.
STORED_CELLS_SCHEMA = LAYER_CELLS_SCHEMA + f", bucket int, {VERSION} long"
# Stored cells are partitioned by table and by a hash bucket of the row key,
# so a batch rewrites only the partitions it touches.
CELL_BUCKETS = 16


# --- city layers --------------------------------------------------------------

def city_layer_state(lines: DataFrame) -> DataFrame:
    """Running sums and counts per level and key over a stream of lines."""
    valid = ingest.valid_cities(ingest.load_cities(lines))
    null = F.lit(None).cast("string")
    keys = F.array(*[
        F.struct(F.lit(level).alias("level"),
                 *[(F.col(k) if k == level else null).alias(k) for k in layers.LEVELS])
        for level in layers.LEVELS])
    keyed = valid.select(F.explode(keys).alias("_k"), "population", "latitude", "longitude")
    return (keyed.select("_k.*", "population", "latitude", "longitude")
            .groupBy("level", "country", "region", "city")
            .agg(F.sum("population").cast("bigint").alias("population"),
                 F.count(F.lit(1)).alias("n"),
                 F.sum("latitude").alias("lat_sum"), F.sum("longitude").alias("lon_sum")))


def _layer_rows(state: DataFrame) -> DataFrame:
    return state.select("level", "country", "region", "city", "population",
                        (F.col("lat_sum") / F.col("n")).alias("latitude"),
                        (F.col("lon_sum") / F.col("n")).alias("longitude"))


def run_city_layers(lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Keep the country, region and city layers current under ``out``.

    The running sums live in Spark's checkpointed state store; after each
    batch the whole current state replaces the three layer tables, which
    is safe to repeat.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = _layer_rows(batch).persist()
        for level in layers.LEVELS:
            write_table(rows.where(F.col("level") == level).select(
                level, "population", "latitude", "longitude"), f"{out}/{CITY_TABLES[level]}", keep=2)
        rows.unpersist()

    writer = city_layer_state(lines).writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, once)


def published_city_layers(spark: SparkSession, out: str) -> DataFrame:
    parts = []
    for level in layers.LEVELS:
        t = read_stored(spark, f"{out}/{CITY_TABLES[level]}")
        parts.append(t.select(
            F.lit(level).alias("level"),
            *[(F.col(k) if k == level else F.lit(None).cast("string")).alias(k)
              for k in layers.LEVELS], "population", "latitude", "longitude"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- elevation pyramid ---------------------------------------------------------

def pyramid_state(lines: DataFrame, zooms: list[Zoom]) -> DataFrame:
    """Running height sums and point counts per finest cell (and per cell of
    any zoom that does not nest in the finest); coarser zooms are rolled up
    from them when published."""
    points = ingest.valid_elevation(ingest.load_elevation(lines))
    return grid.cell_totals(grid.pyramid_cells(points, zooms), ("zoom", "cell_row", "cell_col"))


def run_pyramid(lines: DataFrame, zooms: list[Zoom], out: str, checkpoint: str,
                once: bool = True):
    """Keep one table per zoom current under ``out``; means are divided from
    the running sums and counts when published."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = grid.with_centres(grid.roll_up(batch, zooms), zooms).persist()
        for z in zooms:
            write_table(rows.where(F.col("zoom") == z.zoom).drop("zoom"), f"{out}/{z.table_name}",
                        keep=2)
        rows.unpersist()

    writer = pyramid_state(lines, zooms).writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, once)


def published_pyramid(spark: SparkSession, zooms: list[Zoom], out: str) -> DataFrame:
    parts = [read_stored(spark, f"{out}/{z.table_name}").select(
        F.lit(z.zoom).cast("int").alias("zoom"), "cell_row", "cell_col", "latitude",
        "longitude", "height_sum", "n", "height_mean") for z in zooms]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- counters ----------------------------------------------------------------------

def run_city_counters(lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Keep nb_cities, nb_pop and total_pop current as one-row table ``out``."""
    state = ingest.load_cities(lines).agg(*stats.city_counter_columns())

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out, keep=2)

    writer = state.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, once)


# --- top-K -----------------------------------------------------------------------------

def run_top_k(lines: DataFrame, out: str, checkpoint: str, k: int = ranking.DEFAULT_K,
              once: bool = True):
    """Keep the K largest distinct populations and their greatest names.

    Only K rows are kept between batches: each batch's own top K is merged
    with the previous version, which is the same for a repeated batch. The
    merge (max name per population, then the K largest) loses nothing,
    since a population outside the top K can never return to it.
    """
    cities = ingest.with_population(ingest.load_cities(lines)).select("population", "accent_city")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_latest_version(spark, out, batch_id, TOP_K_SCHEMA)
        # The previous top K bounds the new one from below, so most of the
        # batch is dropped before its shuffle.
        merged = ranking.top_k_cities(batch.unionByName(previous), k, bound_from=previous)
        write_version(merged, out, batch_id)

    writer = cities.writeStream.outputMode("append").foreachBatch(publish)
    return run(writer, checkpoint, once)


def published_top_k(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_version(spark, out, 2**62, TOP_K_SCHEMA).orderBy("population")


# --- stored cells ----------------------------------------------------------------------

def _newest_cells(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    """Stored rows in the newest version below ``before`` of each partition, or
    None when nothing was stored yet."""
    try:
        versions = spark.read.schema(STORED_CELLS_SCHEMA).parquet(out)
    except AnalysisException as error:
        if error.getCondition() != NOTHING_STORED:
            raise
        return None
    versions = versions.where(F.col(VERSION) < before)
    newest = versions.groupBy("table_name", "bucket").agg(F.max(VERSION).alias(VERSION))
    return versions.join(newest, ["table_name", "bucket", VERSION], "left_semi")


def _remove_replaced(spark: SparkSession, out: str, batch_id: int,
                     written: dict[str, list[int]]) -> None:
    """Note the partitions a batch wrote, and remove the versions this run wrote
    there before the last one, which a repeat of the batch would still read."""
    pattern, files = hadoop_folder(spark, f"{out}/table_name=*/bucket=*/{VERSION}={batch_id}")
    for entry in files.globStatus(pattern):
        partition = entry.getPath().getParent().toString()
        own = written.setdefault(partition, [])
        if batch_id not in own:
            own.append(batch_id)
        while len(own) > 2:
            files.delete(hadoop_folder(spark, f"{partition}/{VERSION}={own.pop(0)}")[0], True)


def run_current_cells(cells: DataFrame, out: str, checkpoint: str, once: bool = True,
                      buckets: int = CELL_BUCKETS):
    """Upsert cell writes into the stored cell table at ``out``.

    Each batch is reduced to its latest version per cell, then merged with
    the stored rows of the partitions it touches; a value is replaced only
    by a later version, so older writes arriving late change nothing. Every
    touched partition is written as a new version beside the one it was read
    from, so a stop at any moment loses nothing and a repeated batch gives
    the same table. Of the versions that this run wrote, each partition keeps
    the newest two. ``buckets`` splits each table: more of them make a batch
    rewrite less. An output belongs to one checkpoint and number of buckets.
    """
    written: dict[str, list[int]] = {}

    def publish(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")
        latest = cell_ops.current_cells(batch).withColumn("bucket", bucket)
        stored = _newest_cells(batch.sparkSession, out, batch_id)
        if stored is not None:
            touched = latest.select("table_name", "bucket").distinct()
            old = stored.join(touched, ["table_name", "bucket"], "left_semi").select(*latest.columns)
            latest = cell_ops.current_cells(old.unionByName(latest)).withColumn("bucket", bucket)
        (latest.withColumn(VERSION, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name", "bucket", VERSION).parquet(out))
        _remove_replaced(batch.sparkSession, out, batch_id, written)

    writer = cells.writeStream.outputMode("append").foreachBatch(publish)
    return run(writer, checkpoint, once)


def published_cells(spark: SparkSession, out: str) -> DataFrame:
    stored = _newest_cells(spark, out, 2**62)
    if stored is None:
        stored = spark.createDataFrame([], STORED_CELLS_SCHEMA)
    return stored.select(*cell_ops.CELL_KEY, "value", "written_at")
