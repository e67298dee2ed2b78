"""Raw text files read as lines, the way the batch jobs receive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """One row per line of a file or folder of text files.

    Gives the same columns as the line tables: file_name, line_no, line and
    loaded_at (the file's modification time). Text files carry no line
    positions, so line_no is NULL. ``encoding`` reads non-UTF-8 files, such
    as Latin-1 city lists, through the CSV reader with no separator and no
    quoting; that reader skips blank lines, so they are not counted then.
    """
    if encoding is None:
        df = spark.read.text(path).withColumnRenamed("value", "line")
    else:
        df = (spark.read.option("encoding", encoding).option("sep", "\u0000")
              .option("quote", "").option("escape", "")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .schema("line string").csv(path))
        df = df.withColumn("line", F.coalesce("line", F.lit("")))
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        "line",
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )
