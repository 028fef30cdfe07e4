"""Ranking transforms: newest row per key, rank within a group, global top n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (e.g. newest change time).

    The filter sits directly on ``row_number() == 1``, which Spark turns into a group
    limit applied before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def rank_within(df: DataFrame, groups: Sequence[str | Column], order_by: Sequence[Column],
                name: str = "sequence") -> DataFrame:
    """1-based position within each group under a total order."""
    w = Window.partitionBy(*_cols(groups)).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_n_within(df: DataFrame, groups: Sequence[str | Column], order_by: Sequence[Column],
                 n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1."""
    return rank_within(df, groups, order_by, name).filter(F.col(name) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, name: str = "sequence") -> DataFrame:
    """The first ``n`` rows under a global order, numbered from 1.

    ``orderBy().limit()`` becomes a per-partition top-n merged on one task, so only
    ``n`` rows per partition move; the numbering then runs over at most ``n`` rows.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
