"""Tables that a stream fills with one folder per micro-batch.

A replayed batch overwrites its own folder and touches no other rows, so a crash at any point
loses and repeats nothing. Readers keep the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.windows import latest_per_key

_BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows, replacing an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{path}/{_BATCH}={batch_id}")


def newest_rows(spark: SparkSession, path: str, ddl: str, keys: Sequence[str],
                order: Sequence[Column] = ()) -> DataFrame:
    """Per key the first row in ``order``; among equals that of the latest batch."""
    stored = spark.read.schema(f"{ddl}, {_BATCH} BIGINT").parquet(path)
    return latest_per_key(stored, list(keys), [*order, F.col(_BATCH).desc()]).drop(_BATCH)
