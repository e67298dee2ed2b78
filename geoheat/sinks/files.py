"""Result files and tables.

Text outputs refuse an existing folder, so a finished result is never
mixed with a new one. Tables are replaced as a whole: every write makes a new
version beside the old one, and readers take the newest version that was
written to the end. A write that stops halfway leaves the old table readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.session import shared_dir
from geoheat.sources.tables import hadoop_folder, stored_versions, version_path

# Versions this process wrote, by table path: the only ones it may remove.
_written: dict[str, list[int]] = {}


def delimited(columns: Sequence[str | Column], sep: str) -> Column:
    """Fields joined by ``sep``; NULL fields become empty text so later
    fields keep their positions."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_text(df: DataFrame, path: str, columns: Sequence[str | Column] | None = None,
               sep: str = "\t", heading: str | None = None, single_file: bool = False) -> None:
    """Write rows as delimited text lines to a new folder.

    Rows keep the DataFrame's order across part files. ``heading`` adds one
    heading line at the top, which needs ``single_file``; use that only for
    results of bounded size.
    """
    cols = list(columns) if columns is not None else df.columns
    lines = df.select(delimited(cols, sep).alias("value"))
    if heading is not None:
        if not single_file:
            raise ValueError("a heading line needs single_file=True")
        lines = _with_heading(lines, heading)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def _with_heading(lines: DataFrame, heading: str) -> DataFrame:
    """The heading above the rows, which keep their order.

    Row ids follow the current partition order, and one sort on (heading
    first, id) puts the heading on top; the output is bounded, as
    ``single_file`` requires.
    """
    spark = lines.sparkSession
    head = spark.createDataFrame([(heading, 0, 0)], "value string, _o int, _i bigint")
    body = lines.select("value", F.lit(1).alias("_o"),
                        F.monotonically_increasing_id().alias("_i"))
    return head.unionByName(body).orderBy("_o", "_i").select("value")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                keep: int | None = None) -> None:
    """Create or replace a Parquet table at ``path`` as a whole.

    ``read_stored`` reads it back. Earlier versions stay until they are removed
    with the storage's own tools. A job that replaces a table again and again,
    such as a stream, passes ``keep``: of the versions that this process wrote,
    only the newest ``keep`` stay. Two keep a reader of the last one safe.
    """
    spark = df.sparkSession
    version = max(stored_versions(spark, path, complete=False), default=0) + 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(path, version))
    own = _written.setdefault(path, [])
    own.append(version)
    while keep and len(own) > keep:
        folder, files = hadoop_folder(spark, version_path(path, own.pop(0)))
        files.delete(folder, True)


def store_step(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """An intermediate result written to the shared folder and read back, so that
    later steps read only the partitions they need."""
    path = f"{shared_dir(df.sparkSession)}/geoheat-steps/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON object per line from a column of JSON text, replacing
    the folder as a whole."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)

