"""Where jobs write: the output folder setting and the shared folder."""

import pandas as pd
from pyspark.sql import functions as F

from geoheat.session import (BATCH_BYTES_CONF, OUTPUT_DIR_CONF, _local_writable, new_run_dir,
                             output_root, shared_dir, stored)


def test_output_root_follows_the_setting(spark, scratch_dir):
    before = spark.conf.get(OUTPUT_DIR_CONF, None)
    try:
        spark.conf.set(OUTPUT_DIR_CONF, f"{scratch_dir}/out/")
        assert output_root(spark) == f"{scratch_dir}/out"
        spark.conf.unset(OUTPUT_DIR_CONF)
        assert output_root(spark).endswith("/geoheat") or "geoheat-output" in output_root(spark)
    finally:
        if before is not None:
            spark.conf.set(OUTPUT_DIR_CONF, before)


def test_writability_of_local_and_remote_paths(scratch_dir):
    assert _local_writable(f"file:{scratch_dir}/not/yet/made")
    assert _local_writable("hdfs://namenode/warehouse")
    assert _local_writable(scratch_dir)


def test_shared_folder_and_run_folders(spark, scratch_dir):
    assert shared_dir(spark)
    a, b = new_run_dir(scratch_dir, "x"), new_run_dir(scratch_dir, "x")
    assert a != b and a.startswith(f"{scratch_dir}/x/run-")


def test_wide_rows_reach_python_in_small_batches(spark):
    @F.pandas_udf("long")
    def together(rows: pd.Series) -> pd.Series:
        return pd.Series([len(rows)] * len(rows))

    wide = spark.range(2000, numPartitions=1).select("id", F.repeat(F.lit("x"), 10_000).alias("row"))
    usual = spark.conf.get(BATCH_BYTES_CONF)
    kept = stored(wide.select("id", together("row").alias("n")), batch_bytes=1_000_000)
    assert kept.count() == 2000
    assert kept.agg(F.max("n")).first()[0] <= 110
    assert spark.conf.get(BATCH_BYTES_CONF) == usual
