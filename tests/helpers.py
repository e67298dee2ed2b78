"""Building small line tables for tests, and reading plans."""

import contextlib
import datetime
import io

from geoheat.schemas import CITY_LINES_SCHEMA, DEM_LINES_SCHEMA

T0 = datetime.datetime(2026, 1, 1)


def city_lines(spark, lines, file_name="cities/t/cities-00000.csv"):
    rows = [(file_name, i + 1, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CITY_LINES_SCHEMA)


def dem_lines(spark, lines, tile="N00E000", file_name="tiles/N00E000/batch-000.txt"):
    rows = [(file_name, tile, i + 1, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, DEM_LINES_SCHEMA)


def as_set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def plan_text(df, mode="simple"):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()
