"""Map markers: a layer's maximum, equal-width colour classes and radii."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.numbers import colour_class, colour_of, floored_max, marker_radius
from geoheat.operators.ranking import thin_layer
from geoheat.schemas import DEFAULT_CLASSES, DEFAULT_RADIUS_SCALE
from geoheat.session import ensure_checkpoint_dir


def layer_max(layer: DataFrame, value: str = "population") -> DataFrame:
    """One row: the largest value of a layer, or 0 when negative or empty."""
    return layer.agg(floored_max(F.col(value)).alias(f"max_{value}"))


def with_radius(layer: DataFrame, value: str = "population",
                scale: float = DEFAULT_RADIUS_SCALE) -> DataFrame:
    """Add ``radius`` = sqrt(value) * scale, 0 for a negative value."""
    return layer.withColumn("radius", marker_radius(F.col(value), scale))


def with_colour_class(layer: DataFrame, value: str = "population",
                      classes: int = DEFAULT_CLASSES, materialize: bool = True) -> DataFrame:
    """Add ``colour_class`` and ``colour`` scaled to the layer's maximum.

    The maximum is a scalar subquery: Spark computes it once and hands the
    single value to every task, with no join. The layer is read twice, for
    the maximum and for the classes, so unless ``materialize`` is False (a
    layer read straight from a stored table) it is checkpointed first and
    the work behind it, such as parsing every line, runs once.
    """
    if materialize:
        ensure_checkpoint_dir(layer.sparkSession)
        layer = layer.checkpoint(eager=True)
    maximum = layer.agg(floored_max(F.col(value)).alias("m")).scalar()
    klass = colour_class(F.col(value), maximum, classes)
    return layer.withColumn("colour_class", klass).withColumn("colour", colour_of(klass))


def markers(layer: DataFrame, value: str = "population", classes: int = DEFAULT_CLASSES,
            scale: float = DEFAULT_RADIUS_SCALE, every: int = 1,
            order: Sequence[Column | str] = (), materialize: bool = True) -> DataFrame:
    """Colour class, colour and radius of the points of a layer.

    With ``every`` above 1 the layer is first thinned to positions 0,
    every, 2 * every, ... of ``order``; the maximum is taken after thinning.
    ``materialize`` is as in ``with_colour_class``.
    """
    if every > 1:
        if not order:
            raise ValueError("thinning needs an order")
        layer = thin_layer(layer, order, every)
    return with_radius(with_colour_class(layer, value, classes, materialize), value, scale)
