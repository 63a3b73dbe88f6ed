"""Embedding vectors as array<double> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col, let


def parse_vector(json_text) -> Column:
    """JSON text of numbers as array<double>; null when it does not parse."""
    return F.from_json(col(json_text), "array<double>")


def unit_vector(vec) -> Column:
    """Scale to unit length; null for null, empty, zero, NaN or null-holding vectors."""
    def scaled(v: Column, norm: Column) -> Column:
        bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
        ok = v.isNotNull() & (F.size(v) > 0) & ~bad & (norm > 0) & ~F.isnan(norm) & (norm != float("inf"))
        return F.when(ok, F.transform(v, lambda x: x / norm))

    # Without ``let`` the vector would be read and its length worked out again for each of its numbers.
    return let(vec, lambda v: let(F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)), lambda norm: scaled(v, norm)))


def dot(a, b) -> Column:
    """Dot product; null when either is null or their lengths differ."""
    x, y = col(a), col(b)
    return F.when(x.isNotNull() & y.isNotNull() & (F.size(x) == F.size(y)),
                  F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0),
                              lambda acc, z: acc + z))
