"""Choosing partitions and snapshots of ``etl_date``-partitioned tables.

ODS partitions hold one day's delta; DWD partitions hold full snapshots, the newest
being current. The filters below are written so that Spark prunes partitions: a
literal or a scalar subquery on the partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ETL_DATE = "etl_date"


def stamp_partition(df: DataFrame, etl_date: str, col: str = ETL_DATE) -> DataFrame:
    """Add or replace the constant partition value."""
    return df.withColumn(col, F.lit(etl_date))


def partition(df: DataFrame, etl_date: str, col: str = ETL_DATE) -> DataFrame:
    """The rows of one named partition."""
    return df.filter(F.col(col) == F.lit(etl_date))


def partitions_other_than(df: DataFrame, etl_date: str, col: str = ETL_DATE) -> DataFrame:
    """The rows of every partition except ``etl_date``."""
    return df.filter(F.col(col) != F.lit(etl_date))


def latest_partition(df: DataFrame, col: str = ETL_DATE, before: str | None = None) -> DataFrame:
    """The rows of the greatest partition value, optionally strictly before ``before``.

    ``yyyyMMdd`` strings order like dates. The greatest value is a scalar subquery, so
    the scan only opens the chosen partition.
    """
    candidates = df if before is None else df.filter(F.col(col) < F.lit(before))
    newest = candidates.agg(F.max(col))
    return candidates.filter(F.col(col) == newest.scalar())


def key_range(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with ``lo < key <= hi``."""
    return df.filter((F.col(key) > F.lit(lo)) & (F.col(key) <= F.lit(hi)))


def partition_counts(df: DataFrame, col: str = ETL_DATE) -> DataFrame:
    """Row count of every partition value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
