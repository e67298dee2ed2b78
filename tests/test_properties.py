"""Properties over random inputs, each checked against plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoheat.functions.numbers import population_bucket
from geoheat.functions.parsing import to_double, to_long, trimmed_fields


def bucket_by_hand(p: int, fragments: int) -> int:
    width = 10 ** len(str(p)) // fragments
    return 0 if width == 0 else p - p % width


def split_by_hand(line: str) -> list[str]:
    """A plain string split on commas that drops trailing empty fields, and
    gives one empty field for an empty line."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(1, 40)), min_size=1, max_size=40))
def test_bucket_formula(spark, rows):
    df = spark.createDataFrame(rows, "p bigint, n int")
    by_fragments = [F.when(F.col("n") == n, population_bucket(F.col("p"), n))
                    for n in sorted({n for _, n in rows})]
    got = [r.b for r in df.select(F.coalesce(*by_fragments).alias("b")).collect()]
    assert got == [bucket_by_hand(p, n) for p, n in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="a,é ", max_size=12), min_size=1, max_size=40))
def test_fields_split(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.f for r in df.select(trimmed_fields(F.col("line")).alias("f")).collect()]
    assert got == [split_by_hand(line) for line in lines]


def read_number_by_hand(text: str, whole: bool):
    body = text.strip(" \t\n\r\f\v")
    pattern = r"[+-]?[0-9]+" if whole else r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not re.fullmatch(pattern, body):
        return None
    value = int(body) if whole else float(body)
    if whole and not -2**63 <= value < 2**63:
        return None
    if not whole and value in (float("inf"), float("-inf")):
        return None
    return value


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE xNa", max_size=8), min_size=1, max_size=40))
def test_number_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(to_long(F.col("t")).alias("i"), to_double(F.col("t")).alias("d")).collect()
    assert [r.i for r in rows] == [read_number_by_hand(t, True) for t in texts]
    assert [r.d for r in rows] == [read_number_by_hand(t, False) for t in texts]


def class_by_hand(value: float, maximum: float, classes: int) -> int:
    for i in range(1, classes):
        if value < (maximum / classes) * i:
            return i
    return classes


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-1000, 10**9), min_size=1, max_size=40), st.integers(1, 5))
def test_colour_classes_and_radii(spark, values, classes):
    from geoheat.operators import markers
    from geoheat.schemas import PALETTE
    layer = spark.createDataFrame([(v,) for v in values], "population bigint")
    rows = markers.markers(layer, classes=classes).collect()
    top = max(max(values), 0)
    got = sorted((r.population, r.colour_class, r.colour, r.radius) for r in rows)
    expected = sorted((v, class_by_hand(float(v), float(top), classes),
                       PALETTE[class_by_hand(float(v), float(top), classes) - 1],
                       0.0 if v < 0 else (v ** 0.5) * 20.0) for v in values)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(abs(g[3] - e[3]) <= 1e-9 * max(1.0, e[3]) for g, e in zip(got, expected))
