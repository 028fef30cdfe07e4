"""Vector math on ``array<double>`` columns, kept inside Spark's generated code."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; NULL when either vector has zero length."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def unit(a: Column) -> Column:
    """The vector scaled to length 1; NULL for a zero vector."""
    n = norm(a)
    return F.when(n > 0, F.transform(a, lambda x: x / n))


def element_sums(arrays: Column, width: int) -> list[Column]:
    """Per-position sum aggregates of a fixed-width array column."""
    return [F.sum(F.element_at(arrays, i + 1)) for i in range(width)]


def vector_head(vector: Column, n: int) -> Column:
    """The first n values of an ML vector column as ``array<double>`` (dense or sparse)."""
    return F.slice(vector_to_array(vector), 1, n)


def concat_vectors(*vectors: Column) -> Column:
    """Several ML vector columns laid end to end as one dense vector."""
    return array_to_vector(F.flatten(F.array(*[vector_to_array(v) for v in vectors])))
