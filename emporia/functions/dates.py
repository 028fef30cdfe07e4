"""Date and time expressions: load dates, time literals and calendar-year ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_etl_date(today: dt.date | None = None) -> str:
    """Yesterday as ``yyyyMMdd``: the load date of a nightly run."""
    today = today or dt.date.today()
    return (today - dt.timedelta(days=1)).strftime("%Y%m%d")


def ts_literal(value: str | dt.datetime | None) -> Column:
    """A timestamp without time zone, as the warehouse stores its times.

    ``None`` means the current time of the run.
    """
    if value is None:
        return F.localtimestamp()
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[Column, Column]:
    """The first instant of ``year`` and of the year after, as timestamps."""
    return ts_literal(f"{year}-01-01 00:00:00"), ts_literal(f"{year + 1}-01-01 00:00:00")


def in_year(df: DataFrame, col: str, year: int) -> DataFrame:
    """Rows whose time falls in one calendar year, as a half-open range.

    A range (rather than ``year(col) = y``) is pushed into the Parquet scan.
    """
    lo, hi = year_bounds(year)
    return df.filter((F.col(col) >= lo) & (F.col(col) < hi))
