"""Joins to dimension snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.partitions import latest_partition


def current_dimension(dim: DataFrame, key: str, columns: Sequence[str], pk: str = "id") -> DataFrame:
    """The newest snapshot of a dimension, its key renamed to the fact's column name.

    Choosing one snapshot matters: joining every snapshot multiplies each match.
    """
    return latest_partition(dim).select(F.col(pk).alias(key), *columns)


def with_dimension(fact: DataFrame, dim: DataFrame, fk: str, columns: Sequence[str],
                   pk: str = "id", how: str = "inner") -> DataFrame:
    """Attach dimension columns by ``fact[fk] == dim[pk]`` on the current snapshot.

    With ``how="inner"`` facts without a match (NULL or unknown keys) drop out. Spark
    broadcasts the snapshot when its size (checked from file statistics and at run
    time) is under the broadcast threshold, and shuffles both sides otherwise.
    """
    return fact.join(current_dimension(dim, fk, columns, pk), fk, how)
