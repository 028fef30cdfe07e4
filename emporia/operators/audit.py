"""Audit columns of DWD snapshots: who wrote a row and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.dates import ts_literal


def audit(df: DataFrame, user: str, now: str | dt.datetime | None = None,
          modify: str = "always") -> DataFrame:
    """Stamp the four audit columns.

    Both audit users become ``user``; ``dwd_insert_time`` is set to ``now`` where it is
    NULL (rows new to the dimension). ``dwd_modify_time`` is ``now`` on every row with
    ``modify="always"``, or only where NULL with ``modify="if_null"``.
    """
    if modify not in ("always", "if_null"):
        raise ValueError("modify must be 'always' or 'if_null'")
    now_col = ts_literal(now)
    modified = now_col if modify == "always" else F.coalesce(F.col("dwd_modify_time"), now_col)
    return (df.withColumn("dwd_insert_user", F.lit(user))
              .withColumn("dwd_modify_user", F.lit(user))
              .withColumn("dwd_insert_time", F.coalesce(F.col("dwd_insert_time"), now_col))
              .withColumn("dwd_modify_time", modified))
