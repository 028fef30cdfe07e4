"""Writers: result tables, the partition-replacing upsert, text, JDBC and registration.

The upsert replaces whole partitions with dynamic partition overwrite, so a job that
reruns for the same ``etl_date`` leaves exactly what one clean run leaves: files of an
interrupted run are only committed at job end, and a finished run is simply replaced.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.windows import latest_per_key
from emporia.session import materialize
from emporia.sources.tables import TableSpec, read_table, table_exists

_BATCH = "_from_batch"


def write_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...],
                     fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (df.write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))


def replace_partition(rows: DataFrame, spec: TableSpec, value: str) -> None:
    """Make ``rows`` the whole content of one partition, also when there are none.

    The rows are written as they are: a batch that can repeat a key is ranked before.
    """
    (column,) = spec.partition_by
    rows.drop(column).write.format(spec.fmt).mode("overwrite").save(f"{spec.path}/{column}={value}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Append to or replace a summary table."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _by_keys(rows: DataFrame, batch: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows whose key is (``left_semi``) or is not (``left_anti``) in the batch; NULL = NULL."""
    batch_keys = batch.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()
    cond = [rows[k].eqNullSafe(batch_keys[f"_key_{k}"]) for k in keys]
    return rows.join(batch_keys, cond, how)


def _order_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in names]


def upsert(spark: SparkSession, batch: DataFrame, spec: TableSpec, merge: bool = False,
           keep_newer: bool = False) -> None:
    """Write a batch keyed by ``spec.keys`` into the partitions it touches.

    Within the batch the row with the greatest ``order_by`` value wins per partition and
    key. By default each touched partition is replaced by the batch, which makes a rerun
    idempotent. With ``merge=True`` stored rows of those partitions whose key is not in
    the batch are kept; ``keep_newer=True`` also keeps a stored row whose ordering value
    is greater than the incoming one (the incoming row wins ties).
    """
    part = list(spec.partition_by)
    keys = part + list(spec.keys)
    cols = batch.columns
    kept = None
    stored_before = merge and table_exists(spark, spec)
    if stored_before:
        batch = materialize(batch)  # it is read for its rows, its keys and its partitions
    incoming = batch.withColumn(_BATCH, F.lit(1))
    if stored_before:
        stored = read_table(spark, spec).select(*cols)
        if part:
            stored = stored.join(batch.select(*part).distinct(), part, "left_semi")
        # Only keys in the batch are ranked; other stored rows are rewritten as they are.
        pool = incoming.unionByName(_by_keys(stored, batch, keys, "left_semi").withColumn(_BATCH, F.lit(0)))
        kept = _by_keys(stored, batch, keys, "left_anti")
    else:
        pool = incoming
    if keep_newer:
        order = _order_columns(spec.order_by) + [F.col(_BATCH).desc()]
    else:
        order = [F.col(_BATCH).desc()] + _order_columns(spec.order_by)
    merged = latest_per_key(pool, keys, order).drop(_BATCH)
    if kept is not None:
        merged = merged.unionByName(kept)
    if part:
        write_partitions(merged, spec.path, part, spec.fmt)
    else:
        # An unpartitioned table is rewritten whole; the merged rows are checkpointed
        # first so that the overwrite never reads the files it replaces.
        write_table(materialize(merged), spec.path, "overwrite", (), spec.fmt)


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Save one text line per row into a new folder (or as ``mode`` says)."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a result table in a database."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def _plain(path: str) -> str:
    return re.sub("^file:/+", "/", path).rstrip("/")


def register_table(spark: SparkSession, name: str, spec: TableSpec) -> DataFrame:
    """Register a partitioned table over its folder, discover its partitions, list them.

    An existing table of that name must have the same folder; it is never dropped. Its
    partitions are brought in line with storage and listed.
    """
    ddl = spec.schema
    parts = ", ".join(spec.partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {spec.fmt} "
              f"PARTITIONED BY ({parts}) LOCATION '{spec.path}'")
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    if _plain(found) != _plain(spec.path):
        raise ValueError(f"table {name} already belongs to {found}")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    return spark.sql(f"SHOW PARTITIONS {name}")


def attach_partition(spark: SparkSession, name: str, column: str, value: str, location: str) -> None:
    """Add one partition to a registered table where its files lie; no row is moved or copied.

    Attaching the same folder again changes nothing. A partition that lies elsewhere is left
    as it is and raises an error.
    """
    part = f"PARTITION ({column} = '{value}')"
    if spark.sql(f"SHOW PARTITIONS {name} {part}").isEmpty():
        spark.sql(f"ALTER TABLE {name} ADD {part} LOCATION '{location}'")
        return
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {name} {part}").where("col_name = 'Location'").first().data_type
    if _plain(found) != _plain(location):
        raise ValueError(f"partition {value} of {name} already lies in {found}")


def in_folder(path: str) -> Column:
    """Whether a scanned row's file lies below ``path``."""
    return F.col("_metadata.file_path").contains(_plain(path) + "/")
