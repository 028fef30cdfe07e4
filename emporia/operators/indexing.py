"""Global positions (dense 0-based ids, global ranks) computed without gathering rows.

The rows are range-partitioned on the sort order and checkpointed, so every later
pass sees the same boundaries. A row's position is the number of rows in earlier
partitions (a running sum over one count per partition) plus its position within its
own sorted partition. Only one row per partition is ever combined on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import materialize


def ordinal(df: DataFrame, order_by: Sequence[Column], name: str,
            num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row under a total order ``order_by``."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by))
    pid = F.spark_partition_id()
    placed = ranged.select(
        "*", pid.alias("_p"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"))
    sizes = placed.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition, so its size is bounded by the partition count.
    return (placed.join(F.broadcast(offsets), "_p")
                  .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
                  .drop("_p", "_pos", "_offset"))


def dense_index(df: DataFrame, key: str, index_col: str, num_partitions: int | None = None) -> DataFrame:
    """Map the distinct non-NULL values of ``key`` to 0..n-1 in ascending order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return ordinal(keys, [F.col(key).asc()], index_col, num_partitions).select(key, index_col)


def apply_index(df: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Attach a key's index by an equi-join; Spark broadcasts the mapping when small."""
    return df.join(mapping, key)
