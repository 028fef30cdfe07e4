"""Aggregations: bookmarks, totals, exact medians and baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import materialize


def change_time(time_cols: Sequence[str]) -> Column:
    """The first non-NULL of the time columns (not the greatest)."""
    return F.coalesce(*[F.col(c) for c in time_cols])


def high_water_mark(df: DataFrame, time_cols: Sequence[str], name: str = "max_time") -> DataFrame:
    """One row: the greatest first-non-NULL time; NULL for an empty table."""
    return df.agg(F.max(change_time(time_cols)).alias(name))


def totals(df: DataFrame, keys: Sequence[str | Column], amount: str = "final_total_amount",
           counted: str = "order_id") -> DataFrame:
    """Grouped exact sum of an amount and count of non-NULL ``counted`` values."""
    return df.groupBy(*keys).agg(F.sum(amount).alias("amount"),
                                 F.count(counted).alias("total_count"))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: ``_c`` non-NULL values and ``_r`` rows.

    Combines map-side, and the shuffle spreads a hot group over many reducers by value.
    Counts at a fine grain can be summed to coarser groups before ``median_of_counts``.
    """
    return df.groupBy(*keys, value).agg(F.count(value).alias("_c"), F.count(F.lit(1)).alias("_r"))


def _middle_ranks() -> tuple[Column, Column]:
    return F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (NULL is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _middle_values(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The one or two middle values of each group (``_lo``, ``_hi``) and its rows.

    The (group, value) counts are range-partitioned and checkpointed so that a large
    group spans several partitions. Per group and partition the counts are summed; a
    running sum over those few rows tells which partition holds each middle rank and
    how many values come before it. Only those partitions' slices of the group are
    then walked, each bounded by the partition size.
    """
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(value).asc_nulls_first()]
    placed = (materialize(counts.repartitionByRange(parts, *order))
              .withColumn("_p", F.spark_partition_id()))
    by_group = Window.partitionBy(*keys)
    slices = (placed.groupBy(*keys, "_p").agg(F.sum("_c").alias("_pc"), F.sum("_r").alias("_pr"))
                    .withColumn("_before", F.coalesce(F.sum("_pc").over(
                        by_group.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                    .withColumn("_n", F.sum("_pc").over(by_group))
                    .withColumn("_rows", F.sum("_pr").over(by_group)))
    lower, upper = _middle_ranks()

    def spans(rank: Column) -> Column:
        return (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_pc"))

    targets = slices.where(spans(lower) | spans(upper)).select(*keys, "_p", "_before", "_n")
    walked = _null_safe_join(placed, targets, list(keys) + ["_p"], "inner")
    v = F.col(value)
    within = Window.partitionBy(*keys, "_p").orderBy(v.asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    walked = walked.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))

    def holds(rank: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum"))

    middles = walked.groupBy(*keys).agg(F.max(F.when(holds(lower), v)).alias("_lo"),
                                        F.max(F.when(holds(upper), v)).alias("_hi"))
    groups = slices.groupBy(*keys).agg(F.max("_rows").alias("_rows"))
    return _null_safe_join(groups, middles, keys, "left")


def median_of_counts(counts: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                     rows_name: str | None = None) -> DataFrame:
    """Exact median per group from ``value_counts`` rows: the mean of the two middle values.

    Only distinct values with their counts are ordered, never raw rows, and no task needs
    to hold a whole group. Groups whose values are all NULL get a NULL median.
    """
    median = ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast("double")
    out = _middle_values(counts, keys, value).withColumn(name, median)
    if rows_name:
        out = out.withColumnRenamed("_rows", rows_name)
    return out.drop("_lo", "_hi", "_rows")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median",
                 rows_name: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (one row per group, NULL when no values).

    With ``rows_name`` the group's row count (NULL values included) is returned too.
    """
    return median_of_counts(value_counts(df, keys, value), keys, value, name, rows_name)


def baskets(pairs: DataFrame, key: str, item: str, name: str = "items") -> DataFrame:
    """Each key's distinct items as one ascending list (bounded by the item count)."""
    return pairs.groupBy(key).agg(F.sort_array(F.collect_set(item)).alias(name))
