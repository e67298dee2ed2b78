"""Profiling counters, country totals, place deduplication and the log-scale
population histogram.

Every aggregate here is a ``groupBy`` whose partial aggregation runs before
the shuffle, so a key holding a large share of the rows still sends one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.numbers import bucket_width, population_bucket
from geoheat.functions.parsing import piece, to_long, trimmed_fields

PLACE = ("city", "latitude", "longitude")


def city_counters(cities: DataFrame) -> DataFrame:
    """One row: rows with country, city and display name; rows with a
    population; the 64-bit total population (0 when there is none)."""
    return cities.agg(*city_counter_columns())


def city_counter_columns():
    named = (F.col("country").isNotNull() & F.col("city").isNotNull()
             & F.col("accent_city").isNotNull())
    return [
        F.count_if(named).cast("bigint").alias("nb_cities"),
        F.count("population").cast("bigint").alias("nb_pop"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("total_pop"),
    ]


def ingest_counters(data_lines: DataFrame) -> DataFrame:
    """Counters of the place-deduplication step over header-free lines.

    n_lines counts every line; n_given those with at least seven fields
    (trailing empty fields removed) and a non-empty fifth field, readable or
    not; sum_values adds the readable populations among them.
    """
    fields = trimmed_fields(F.col("line"))
    given = F.coalesce((F.size(fields) >= 7) & (piece(fields, 4) != F.lit("")), F.lit(False))
    with_flags = data_lines.select(given.alias("given"), piece(fields, 4).alias("pop_text"))
    return with_flags.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if("given").cast("bigint").alias("n_given"),
        F.coalesce(F.sum(F.when(F.col("given"), to_long(F.col("pop_text")))), F.lit(0))
        .cast("bigint").alias("sum_values"),
    )


def distinct_populated_lines(data_lines: DataFrame) -> DataFrame:
    """Distinct line texts whose fifth field exists and is not empty."""
    fifth = piece(F.split(F.col("line"), ",", -1), 4)
    return (data_lines.where(F.coalesce(fifth != F.lit(""), F.lit(False)))
            .select("line").distinct())


def cities_by_country(cities: DataFrame) -> DataFrame:
    """Rows per exact country text where country and city are present."""
    return (cities.where(F.col("country").isNotNull() & F.col("city").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("n")))


def population_by_country(cities: DataFrame) -> DataFrame:
    """64-bit population sum per country where country and population are present."""
    return (cities.where(F.col("country").isNotNull() & F.col("population").isNotNull())
            .groupBy("country").agg(F.sum("population").cast("bigint").alias("population")))


def country_totals(cities: DataFrame) -> DataFrame:
    """Named city rows and total population per country, in one aggregate.

    A country appears when one of its rows has a city or a population;
    n_cities is 0 and population NULL when it has none of that kind.
    """
    return (cities.where(F.col("country").isNotNull()
                         & (F.col("city").isNotNull() | F.col("population").isNotNull()))
            .groupBy("country")
            .agg(F.count("city").cast("bigint").alias("n_cities"),
                 F.sum("population").cast("bigint").alias("population")))


def mean_population_by_country(valid: DataFrame) -> DataFrame:
    """Rows, population sum and mean population per country."""
    return (valid.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("population").cast("bigint").alias("population_sum"))
            .withColumn("mean_population", F.col("population_sum") / F.col("n")))


def max_population_by_place(cities: DataFrame) -> DataFrame:
    """One row per place (city, latitude, longitude), NULL equal to NULL,
    with its largest population floored at 0. Rows need a population and a
    longitude; the country is not part of the place."""
    return (cities.where(F.col("population").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(*PLACE)
            .agg(F.greatest(F.max("population"), F.lit(0)).cast("bigint").alias("population")))


def places_with_several_populations(cities: DataFrame) -> DataFrame:
    """Places seen with two or more population values, with their spread.

    Two aggregations: first per (place, population), then per place, so even
    a place repeated across a large share of the rows is combined map-side.
    """
    per_value = (cities.where(F.col("population").isNotNull() & F.col("longitude").isNotNull())
                 .groupBy(*PLACE, "population").agg(F.count(F.lit(1)).alias("rows")))
    return (per_value.groupBy(*PLACE)
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.min("population").alias("min_population"),
                 F.max("population").alias("max_population"),
                 F.sum("rows").cast("bigint").alias("n_rows"))
            .where(F.col("n_values") >= 2))


def population_buckets(cities: DataFrame, fragments: int = 20) -> DataFrame:
    """Width and bucket of each distinct non-negative population."""
    values = cities.where(F.col("population") >= 0).select("population").distinct()
    return values.select(
        "population",
        bucket_width(F.col("population"), fragments).try_cast("bigint").alias("width"),
        population_bucket(F.col("population"), fragments).alias("bucket"))


def population_histogram(values: DataFrame, fragments: int = 10,
                         column: str = "population") -> DataFrame:
    """Count, truncated mean, maximum and minimum per log-scale bucket.

    Negative and NULL values are left out. The mean is floor(sum / n) in
    64-bit integers.
    """
    p = F.col(column)
    kept = values.where(p >= 0).select(p.alias("p"), population_bucket(p, fragments).alias("bucket"))
    return (kept.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("p").cast("bigint").alias("_sum"),
                 F.max("p").alias("max_population"), F.min("p").alias("min_population"))
            .select("bucket", "n", F.expr("_sum div n").cast("bigint").alias("avg_population"),
                    "max_population", "min_population"))


def deduplicated_histogram(cities: DataFrame, fragments: int = 10) -> DataFrame:
    """Each place's largest population, then the histogram of places."""
    return population_histogram(max_population_by_place(cities), fragments)


def mean_from_totals(sums: DataFrame, counts: DataFrame, key: str | list[str],
                     sum_col: str = "total", count_col: str = "n",
                     out: str = "mean") -> DataFrame:
    """Inner equi-join of per-key sums with per-key counts, then the mean.

    For callers that already hold separate totals; computing both in one
    ``agg`` avoids the join.
    """
    return (sums.join(counts, on=key, how="inner")
            .withColumn(out, F.col(sum_col) / F.col(count_col)))


def combine_measures(frames: list[DataFrame], key: str | list[str]) -> DataFrame:
    """Put separately computed measures of the same keys on one row, matched by key."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.join(frame, on=key, how="inner")
    return result


def country_validity(flagged: DataFrame) -> DataFrame:
    """Per exact country text (NULL included): rows, rows with a population,
    rows kept by the map layers and their share.

    ``flagged`` holds typed city rows with a boolean ``valid`` column.
    """
    return (flagged.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("population").alias("n_with_population"),
                 F.count_if("valid").cast("bigint").alias("n_valid"))
            .withColumn("valid_share", F.col("n_valid") / F.col("n_rows")))
