"""Incremental loads: the bookmark of what a table already holds and the rows after it.

The bookmark is a single typed value. The filter on it is written as plain
comparisons (``op > m OR (op IS NULL AND create > m)``) rather than ``coalesce(...) > m``,
so a database or Parquet source receives it as a pushed-down predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.dates import ts_literal
from emporia.operators.aggregates import high_water_mark
from emporia.operators.partitions import partitions_other_than


def bookmark(ods: DataFrame, time_cols: tuple[str, ...], etl_date: str):
    """The greatest first-non-NULL change time in ODS outside partition ``etl_date``."""
    row = high_water_mark(partitions_other_than(ods, etl_date), time_cols).first()
    return None if row is None else row["max_time"]


def rows_after(df: DataFrame, time_cols: tuple[str, ...], mark) -> DataFrame:
    """Rows whose first non-NULL time is strictly above the mark; all rows without one."""
    if mark is None:
        return df
    m = ts_literal(mark)
    cond: Column | None = None
    earlier_null: Column | None = None
    for c in time_cols:
        term = F.col(c) > m
        if earlier_null is not None:
            term = earlier_null & term
        cond = term if cond is None else cond | term
        null = F.col(c).isNull()
        earlier_null = null if earlier_null is None else earlier_null & null
    return df.filter(cond)


def backfill(df: DataFrame, col: str, fallback: str) -> DataFrame:
    """Replace NULL in ``col`` with ``fallback``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.col(fallback)))
