"""Spark session settings and the storage locations the jobs write to."""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folder under which jobs write their result tables. Falls back to the
# session's warehouse folder, which a cluster points at shared storage.
OUTPUT_DIR_CONF = "spark.geoheat.outputDir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "geoheat", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local session without the setting gets a folder of its own,
    kept as the context's checkpoint folder for later calls.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geoheat-shared-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = shared_dir(spark)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)


def stored(df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that outlive any executor, instead of
    computing ``df`` again. Unlike a checkpoint, files carry no conditions over
    from the plan that made them: in a loop those would multiply with every round.

    ``batch_bytes`` bounds what Python functions in ``df`` get at a time, for rows
    so wide that Spark's usual batches take much memory.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/geoheat-steps/{uuid.uuid4().hex}"
    if batch_bytes is None:
        df.write.parquet(path)
    else:
        usual = spark.conf.get(BATCH_BYTES_CONF)
        spark.conf.set(BATCH_BYTES_CONF, batch_bytes)
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(BATCH_BYTES_CONF, usual)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder holding the tables the build jobs write.

    ``spark.geoheat.outputDir`` when set; else the session's warehouse
    folder, unless that is a local folder this process cannot write, in
    which case the shared folder of ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not _local_writable(warehouse):
        return shared_dir(spark) + "/geoheat-output"
    return warehouse + "/geoheat"


def _local_writable(path: str) -> bool:
    """False only for a local path whose nearest existing folder is read-only."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    elif "://" in path:
        return True
    folder = os.path.abspath(path)
    while not os.path.exists(folder):
        parent = os.path.dirname(folder)
        if parent == folder:
            break
        folder = parent
    return os.access(folder, os.W_OK)


def new_run_dir(base: str, name: str) -> str:
    """A folder name no earlier run used, for outputs that refuse to overwrite."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"
