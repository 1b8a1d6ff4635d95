"""Vector arithmetic on `array<float>` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine_similarity(a: Column, b: Column, digits: int | None = 6) -> Column:
    """Cosine of two vectors in double; NULL when either has zero length."""
    denominator = norm(a) * norm(b)
    score = F.when(denominator > 0, dot(a, b) / denominator)
    return F.round(score, digits) if digits is not None else score
