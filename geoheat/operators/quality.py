"""Data-quality views of the raw line tables: repeats, re-loads and tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.ingest import valid_elevation_flag


def repeated_lines(data_lines: DataFrame) -> DataFrame:
    """Line texts occurring at least twice, empty lines aside, with their count.

    Counting is combined map-side, so a line copied many times sends one
    partial count per task.
    """
    return (data_lines.where(F.col("line") != F.lit("")).groupBy("line")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2))


def reloaded_files(lines: DataFrame) -> DataFrame:
    """Files whose line numbers occur on several rows: files read twice.

    Expects source, file_name, line_no and loaded_at. Line numbers are dense, so
    different ones are counted exactly in bitmaps, one per file and block of
    32,768 lines: a task sends one row per block it has read instead of one row
    per line, and a very large file is still spread over many tasks.
    """
    per_block = (lines.groupBy("source", "file_name", F.bitmap_bucket_number("line_no").alias("_block"))
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("_seen"),
                      F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")))
    return (per_block.groupBy("source", "file_name")
            .agg(F.sum("_rows").cast("bigint").alias("n_rows"),
                 F.sum(F.bitmap_count("_seen")).cast("bigint").alias("n_lines"),
                 F.min("_first").alias("first_loaded_at"),
                 F.max("_last").alias("last_loaded_at"))
            .where(F.col("n_rows") > F.col("n_lines")))


def tile_profile(points: DataFrame) -> DataFrame:
    """Per tile: lines, kept points, missing heights and the kept height range."""
    kept = valid_elevation_flag()
    return points.groupBy("tile").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kept).cast("bigint").alias("n_valid"),
        F.count_if(F.col("height").isNull()).cast("bigint").alias("n_no_height"),
        F.min(F.when(kept, F.col("height"))).alias("height_min"),
        F.max(F.when(kept, F.col("height"))).alias("height_max"))


def height_bands(points: DataFrame, width: float = 100.0) -> DataFrame:
    """Per tile and band of ``width`` metres: kept points whose height lies
    in [band_min, band_min + width). A fill value such as -32768 shows as a
    band far below the rest."""
    kept = points.where(valid_elevation_flag())
    band = (F.floor(F.col("height") / F.lit(width)) * F.lit(width)).cast("double")
    return kept.groupBy("tile", band.alias("band_min")).agg(F.count(F.lit(1)).alias("n"))
