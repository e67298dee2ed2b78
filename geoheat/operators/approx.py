"""Approximate aggregates that stay cheap on the full feed.

Each is a mergeable sketch (HyperLogLog++ or a quantile summary), so tasks
build partial sketches and only those cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str,
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value`` texts per ``key``."""
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key)
            .agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("n")))


def approx_quantiles(df: DataFrame, column: str, probabilities=DECILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability q with a value of the column near rank q * n."""
    qs = F.percentile_approx(column, list(probabilities), accuracy)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (df.where(F.col(column).isNotNull()).agg(qs.alias("_v"))
            .select(F.explode(F.arrays_zip(probs.alias("q"), F.col("_v").alias("v"))).alias("_z"))
            .select(F.col("_z.q").alias("q"), F.col("_z.v").alias(column)))


def approx_median_per_key(df: DataFrame, keys: list[str], column: str,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median of a column per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, 0.5, accuracy).alias(f"{column}_median"))
