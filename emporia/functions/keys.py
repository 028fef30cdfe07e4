"""Row keys in UUID form: stable ones derived from business keys, and random ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uuid_shape(hex32: Column) -> Column:
    """Lay 32 hex digits out as 8-4-4-4-12."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def stable_uuid(keys: Sequence[str]) -> Column:
    """A key that depends only on the business key, so reruns overwrite, not duplicate.

    It is the MD5 of the key values joined by ``|``, in UUID shape.
    """
    joined = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return uuid_shape(F.md5(joined))


def random_uuid() -> Column:
    """A fresh version-4 UUID per row."""
    return F.expr("uuid()")


def with_uuid(df: DataFrame, keys: Sequence[str] | None = None, name: str = "uuid") -> DataFrame:
    """Add a row key: stable from ``keys`` when given, else a fresh random UUID."""
    return df.withColumn(name, stable_uuid(keys) if keys else random_uuid())
