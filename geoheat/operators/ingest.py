"""Typing city and elevation lines, and the validity rules of the map and grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.parsing import (is_header, piece, pieces, text_field, to_double,
                                       to_long, trimmed_fields)
from geoheat.schemas import (CITY_COLUMNS, CITY_LAT_BOUNDS, CITY_LON_BOUNDS, ELEVATION_COLUMNS,
                             GLOBE_LAT_BOUNDS, GLOBE_LON_BOUNDS)

_PARTS = "_parts"


def _with_parts(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_PARTS, pieces(F.col("line")))


def drop_header(lines: DataFrame) -> DataFrame:
    """Remove header lines, recognised by content wherever they occur: the
    fifth comma-separated field is exactly 'Population'."""
    return lines.where(~is_header(pieces(F.col("line"))))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (trailing empty fields removed) and ``n_fields``."""
    return (lines.withColumn("fields", trimmed_fields(F.col("line")))
            .withColumn("n_fields", F.size("fields")))


def explode_tokens(split: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """One row per field of ``split_fields``: 1-based position and the token."""
    return split.select(*keep, F.posexplode("fields").alias("position", "token")).select(
        *keep, (F.col("position") + 1).cast("int").alias("position"), "token")


def _city_value(parts: Column, name: str) -> Column:
    position = CITY_COLUMNS.index(name)
    if name == "population":
        return to_long(piece(parts, position)).alias(name)
    if name in ("latitude", "longitude"):
        return to_double(piece(parts, position)).alias(name)
    return text_field(parts, position).alias(name)


def typed_columns(values: list[Column]) -> Column:
    """Produce parsed values as the columns of a one-row generator.

    A filter on columns computed by a projection is pushed below it with
    the expressions copied into every predicate, so each line would be cut
    and read again for every condition. Columns made by a generator stay
    put: filters on them run above it, on values computed once per line.
    """
    return F.inline(F.array(F.struct(*values)))


def load_cities(lines: DataFrame, keep: Sequence[str] = (),
                columns: Sequence[str] = CITY_COLUMNS) -> DataFrame:
    """Type the fields of every city line and drop header lines.

    ``columns`` names the fields to read, all seven by default. Reading numbers
    is most of the work on a line, so a job names only the fields it uses.

    Absent or empty pieces give NULL; the population must be a whole number
    and the coordinates decimal numbers, otherwise NULL. Pieces after the
    seventh are ignored. ``keep`` names input columns to carry along.
    """
    parts = F.col(_PARTS)
    flagged = _with_parts(lines).select(*keep, typed_columns(
        [is_header(parts).alias("_header"), *[_city_value(parts, c) for c in columns]]))
    return flagged.where(~F.col("_header")).drop("_header")


def with_population(cities: DataFrame) -> DataFrame:
    """Rows that carry a readable population; zero and negatives included."""
    return cities.where(F.col("population").isNotNull())


def _between(col: str, bounds: tuple[float, float]) -> Column:
    return (F.col(col) > F.lit(bounds[0])) & (F.col(col) < F.lit(bounds[1]))


def _city_rules() -> list[tuple[str, Column]]:
    """The validity rules of the map layers, in the order they are checked."""
    return [
        ("population", F.col("population").isNotNull() & (F.col("population") != -1)),
        ("country", F.col("country").isNotNull()),
        ("region", F.col("region").isNotNull()),
        ("city", F.col("city").isNotNull()),
        ("latitude", F.coalesce(_between("latitude", CITY_LAT_BOUNDS), F.lit(False))),
        ("longitude", F.coalesce(_between("longitude", CITY_LON_BOUNDS), F.lit(False))),
    ]


def _all_of(rules: list[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, rule in rules:
        cond = cond & rule
    return cond


def _first_broken(rules: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for name, rule in reversed(rules):
        expr = F.when(~rule, F.lit(name)).otherwise(expr)
    return expr


def valid_cities(cities: DataFrame) -> DataFrame:
    """Rows fit for the map layers: a population other than -1, country,
    region and city present, -91 < latitude < 91, -181 < longitude < 181.
    The bounds are one degree wider than the globe on purpose."""
    return cities.where(_all_of(_city_rules()))


def flag_valid_cities(cities: DataFrame) -> DataFrame:
    """Add ``valid``: True for a row the map layers keep."""
    return cities.withColumn("valid", _all_of(_city_rules()))


def city_rejects(cities: DataFrame) -> DataFrame:
    """Rows the map layers reject, with ``reason``, the first rule broken."""
    rules = _city_rules()
    return cities.where(~_all_of(rules)).withColumn("reason", _first_broken(rules))


def load_elevation(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type latitude, longitude and height of every elevation line.

    Unreadable or absent values give NULL; heights -1 and -32768 are kept as
    numbers. Further pieces are ignored.
    """
    parts = F.col(_PARTS)
    return _with_parts(lines).select(*keep, typed_columns(
        [to_double(piece(parts, i)).alias(c) for i, c in enumerate(ELEVATION_COLUMNS)]))


def _elevation_rules() -> list[tuple[str, Column]]:
    return [
        ("height", F.col("height").isNotNull()),
        ("latitude", F.coalesce(_between("latitude", GLOBE_LAT_BOUNDS), F.lit(False))),
        ("longitude", F.coalesce(_between("longitude", GLOBE_LON_BOUNDS), F.lit(False))),
    ]


def valid_elevation(points: DataFrame) -> DataFrame:
    """Points with a height strictly inside the globe's bounds."""
    return points.where(_all_of(_elevation_rules()))


def elevation_rejects(points: DataFrame) -> DataFrame:
    """Points the grids reject, with ``reason``, the first rule broken."""
    rules = _elevation_rules()
    return points.where(~_all_of(rules)).withColumn("reason", _first_broken(rules))


def valid_elevation_flag() -> Column:
    """True for a point the grids keep."""
    return _all_of(_elevation_rules())

