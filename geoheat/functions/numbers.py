"""Arithmetic of the log-scale histogram, the elevation grid and the markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoheat.schemas import DEFAULT_CLASSES, DEFAULT_RADIUS_SCALE, PALETTE


def bucket_width(population: Column, fragments: int) -> Column:
    """Width of the log-scale bucket of a non-negative population.

    top = 10 ** (number of decimal digits), width = top div fragments. The
    arithmetic runs in DECIMAL(20, 0) so a 19-digit population cannot
    overflow; powers of ten up to 10**22 are exact in a double.
    """
    if fragments < 1:
        raise ValueError("fragments must be at least 1")
    digits = F.length(population.cast("string"))
    top = F.pow(F.lit(10.0), digits).cast("decimal(20,0)")
    width = F.floor(top / F.lit(fragments)).cast("decimal(20,0)")
    return F.when(population >= 0, width)


def population_bucket(population: Column, fragments: int) -> Column:
    """Log-scale bucket label: p - (p mod width), and 0 when the width is 0.

    The width divides [0, top), not the decade, so several decades can share
    a label; buckets are grouped by the label alone.
    """
    width = bucket_width(population, fragments)
    p = population.cast("decimal(20,0)")
    return (F.when(population < 0, F.lit(None))
            .when(width == 0, F.lit(0))
            .otherwise((p - p % width).cast("bigint"))).cast("bigint")


def cell_index(coordinate: Column, origin: float, step: float | Column,
               cells: int | Column) -> Column:
    """Grid index of a coordinate, closed below and open above.

    The last index is a cap: a coordinate just below the far edge can round
    to the edge itself in floating point.
    """
    raw = F.floor((coordinate - F.lit(origin)) / step)
    return F.least(raw, F.lit(cells) - 1 if isinstance(cells, int) else cells - 1).cast("int")


def cell_centre(index: Column, origin: float, step: float | Column) -> Column:
    """Centre of a cell: origin + (index + 0.5) * step."""
    return F.lit(origin) + (index + F.lit(0.5)) * step


def colour_class(value: Column, maximum: Column, classes: int = DEFAULT_CLASSES) -> Column:
    """Equal-width class from zero to the maximum: the first i in 1..classes-1
    with value < (maximum / classes) * i, otherwise ``classes``."""
    if not 1 <= classes <= len(PALETTE):
        raise ValueError(f"classes must be between 1 and {len(PALETTE)}")
    width = maximum.cast("double") / F.lit(float(classes))
    expr = F.lit(classes)
    for i in range(classes - 1, 0, -1):
        expr = F.when(value.cast("double") < width * F.lit(float(i)), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def colour_of(klass: Column) -> Column:
    """Colour of a class 1 to 5."""
    return F.element_at(F.array(*[F.lit(c) for c in PALETTE]), klass)


def marker_radius(value: Column, scale: float = DEFAULT_RADIUS_SCALE) -> Column:
    """sqrt(value) * scale, so circle area follows the value; 0 when negative."""
    v = value.cast("double")
    return F.when(v < 0, F.lit(0.0)).otherwise(F.sqrt(v) * F.lit(float(scale)))


def floored_max(value: Column) -> Column:
    """Aggregate: the largest value, or 0 when it is negative or there is none."""
    return F.greatest(F.coalesce(F.max(value), F.lit(0)), F.lit(0))


def plain_digits(value: Column) -> Column:
    """A number as plain decimal digits, its fraction dropped toward zero
    (10000000.0 gives '10000000')."""
    v = value.cast("double")
    whole = v - (v % F.lit(1.0))
    return whole.try_cast("decimal(38,0)").cast("string")
