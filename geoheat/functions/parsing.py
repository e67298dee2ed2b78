"""Cutting comma-separated lines into fields and reading numbers from text.

Lines carry no quoting: a comma always separates fields. Missing or
unreadable values become NULL; no line raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoheat.schemas import HEADER_POPULATION

# A whole decimal integer with optional sign, white space around it allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A decimal number with optional sign, fraction and exponent. Text such as
# 'NaN', 'Infinity' or hexadecimal forms does not match.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def pieces(line: Column) -> Column:
    """Every comma-separated piece of a line, trailing empty pieces kept."""
    return F.split(line, ",", -1)


def piece(parts: Column, index: int) -> Column:
    """The piece at a 0-based position, NULL when absent."""
    return F.get(parts, index)


def text_field(parts: Column, index: int) -> Column:
    """A text field: NULL when absent or empty, otherwise unchanged."""
    return F.nullif(piece(parts, index), F.lit(""))


def to_long(text: Column) -> Column:
    """Read a whole integer that fits 64 bits; NULL for anything else."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Read a decimal number, exponent allowed; NULL for anything else,
    including a number too large for a double (such as 1e400)."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)


def is_header(parts: Column) -> Column:
    """True for a header line, whose fifth piece is exactly 'Population'."""
    return F.coalesce(piece(parts, 4) == F.lit(HEADER_POPULATION), F.lit(False))


def trimmed_fields(line: Column) -> Column:
    """Fields of a line with trailing empty fields removed.

    A line made only of commas gives an empty array and an empty line one
    empty field, the way a plain string split on commas behaves.
    """
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(line.rlike("^,+$"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(line, ",+$", ""), ",", -1)))
