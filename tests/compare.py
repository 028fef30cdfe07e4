"""Compare a Spark result with DuckDB running reference SQL over the same exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_rows(export_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(export_dir):
        table, kind = os.path.splitext(name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(export_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, export_dir: str, sql: str, digits: int = 6, ordered: bool = False):
    cols, expected = duck_rows(export_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got_n = [tuple(_norm(v, digits) for v in r) for r in got]
        exp_n = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        got_n, exp_n = normalise(got, digits), normalise(expected, digits)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for a, b in zip(got_n, exp_n):
        assert a == b, (a, b)
