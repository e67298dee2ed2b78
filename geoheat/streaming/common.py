"""Running streams and the folders they keep progress and results in."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geoheat.session import output_root, shared_dir

VERSION = "version"
# Spark's error for a folder that does not exist yet.
NOTHING_STORED = "PATH_NOT_FOUND"


def stream_locations(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new (checkpoint, output) folder pair for one run of a stream.

    Checkpoints go under the shared folder of ``spark.checkpoint.dir``;
    published tables under the output root.
    """
    run = f"{name}-{uuid.uuid4().hex[:12]}"
    return f"{shared_dir(spark)}/geoheat-streams/{run}", f"{output_root(spark)}/streams/{run}"


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a stream with its checkpoint. With ``once`` it processes every
    file available now, in as many batches as the source allows, and ends."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_latest_version(spark: SparkSession, path: str, before: int, schema: str) -> DataFrame:
    """Rows of the newest version folder below ``before``, or no rows.

    Versions are folders ``version=<batch id>``; reading the newest one
    below the current batch makes a repeated batch give the same result.
    """
    try:
        versions = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != NOTHING_STORED:
            raise
        return spark.createDataFrame([], schema)
    older = versions.where(F.col(VERSION) < before)
    newest = older.agg(F.max(VERSION)).scalar()
    return older.where(F.col(VERSION) == newest).drop(VERSION)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one version folder, replacing a partial one from a failed try."""
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={batch_id}")
