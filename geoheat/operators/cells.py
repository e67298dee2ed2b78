"""Wide-column cells: the storage layout of the map layers.

A stored layer is a table of text cells keyed by (row_key, family,
qualifier), each with a version time. These operators pick current
versions, rebuild typed rows and export rows as cells and JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.numbers import plain_digits
from geoheat.functions.parsing import to_double

CELL_KEY = ("table_name", "row_key", "family", "qualifier")


def current_cells(cells: DataFrame) -> DataFrame:
    """The latest version of every cell, whatever order versions arrive in."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "written_at").alias("value"),
        F.max("written_at").alias("written_at"))


def table_cells(current: DataFrame, table: str, family: str) -> DataFrame:
    """Current cells of one stored table and family."""
    return current.where((F.col("table_name") == table) & (F.col("family") == family))


def from_cells(cells: DataFrame, text: Sequence[str] = (), numbers: Sequence[str] = (),
               require: Sequence[str] = ()) -> DataFrame:
    """Rebuild rows from cells: one row per row_key with at least one cell.

    ``text`` qualifiers keep their stored text; ``numbers`` are read as
    decimal numbers (exponent allowed), NULL when absent, empty or
    unreadable. Rows lacking a cell of a ``require`` qualifier are left out.
    """
    def pick(q: str) -> Column:
        return F.max(F.when(F.col("qualifier") == q, F.col("value")))

    wanted = list(dict.fromkeys([*text, *numbers, *require]))
    rows = cells.groupBy("row_key").agg(*[pick(q).alias(q) for q in wanted])
    for q in require:
        rows = rows.where(F.col(q).isNotNull())
    return rows.select("row_key", *[F.col(q) for q in text],
                       *[to_double(F.col(q)).alias(q) for q in numbers])


def cell_value(col: str, kind: str) -> Column:
    """A field as cell text: plain digits for integers, text that reads back
    as the same double for doubles, strings unchanged."""
    if kind == "integer":
        return F.col(col).cast("bigint").cast("string")
    if kind == "double":
        return F.col(col).cast("double").cast("string")
    return F.col(col).cast("string")


def to_cells(rows: DataFrame, family: str, fields: dict[str, tuple[str, str]],
             keep: Sequence[str] = ()) -> DataFrame:
    """Export keyed rows as cells: one text cell per field.

    ``fields`` maps each qualifier to (column, kind) with kind 'text',
    'integer' or 'double'. NULL fields give no cell. ``keep`` names columns
    to carry onto every cell, such as the table name.
    """
    values = [F.struct(F.lit(q).alias("qualifier"), cell_value(c, kind).alias("value"))
              for q, (c, kind) in fields.items()]
    return (rows.select(*keep, "row_key", F.explode(F.array(*values)).alias("_cell"))
            .select(*keep, "row_key", F.lit(family).alias("family"), "_cell.qualifier",
                    "_cell.value")
            .where(F.col("value").isNotNull()))


def point_json(rows: DataFrame, value: str = "population") -> DataFrame:
    """pop, lat and lon as text and as one JSON object of strings.

    Rows missing the value or a coordinate are left out; the value is given
    as plain digits, its fraction dropped toward zero.
    """
    kept = rows.where(F.col(value).isNotNull() & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull())
    return (kept.select("row_key", plain_digits(F.col(value)).alias("pop"),
                        F.col("latitude").cast("string").alias("lat"),
                        F.col("longitude").cast("string").alias("lon"))
            .withColumn("json", F.to_json(F.struct("pop", "lat", "lon"))))


def stored_text_json(cells: DataFrame, value: str = "population") -> DataFrame:
    """Rows whose value, latitude and longitude cells all exist, as a JSON
    object of the stored texts, unchanged."""
    fields = (value, "latitude", "longitude")
    rows = from_cells(cells, text=fields, require=fields)
    return rows.select("row_key", F.to_json(F.struct(
        F.col(value).alias("pop"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"))).alias("json"))
