"""Find source changes that never reached the warehouse, load them and renew the dimensions.

The nightly loads follow high-water marks, so they miss users who arrive late and edits of old
SKUs. This repair compares every source row with the versions stored for its id instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.aggregates import change_time
from emporia.operators.audit import audit
from emporia.operators.partitions import stamp_partition
from emporia.operators.windows import latest_per_key
from emporia.plans.dimensions import DIM_SKU_COLUMNS, DIM_USER_COLUMNS, MERGE_USER
from emporia.session import fresh_dir
from emporia.sources.sinks import replace_partition, upsert
from emporia.sources.tables import read_export
from emporia.sources.warehouse import Warehouse

TIMES = ("operate_time", "create_time")
# Source table, its ODS table, its dimension and that one's columns.
REPAIRED = [("user_info", "ods_user_info", "dim_user_info", DIM_USER_COLUMNS),
            ("sku_info", "ods_sku_info", "dim_sku_info", DIM_SKU_COLUMNS)]


def missing_changes(source: DataFrame, ods: DataFrame) -> DataFrame:
    """The source rows that no stored version of their id is as new as.

    Adds ``reason`` ('new' for an unknown id, else 'changed'), ``change_time`` and
    ``ods_time``, the id's newest change in the ODS table. Rows without an id are left out; one
    without any time counts as older than every stored version.
    """
    stored = (ods.groupBy(F.col("id").alias("_id"))
                 .agg(F.max(change_time(TIMES)).alias("ods_time"), F.lit(True).alias("_known")))
    changed = change_time(TIMES)
    is_new = F.col("_known").isNull()
    return (source.where("id is not null").withColumn("change_time", changed)
                  .join(stored, F.col("id") == F.col("_id"), "left")
                  .withColumn("reason", F.when(is_new, "new").otherwise("changed"))
                  .where(is_new | (F.col("change_time") > F.col("ods_time"))
                         | (F.col("change_time").isNotNull() & F.col("ods_time").isNull()))
                  .drop("_id", "_known"))


def newest_versions(ods: DataFrame, etl_date: str, now: str | dt.datetime | None, user: str) -> DataFrame:
    """Every id of an ODS table in the version that changed last, as a dimension snapshot."""
    rows = latest_per_key(ods.where("id is not null"), ["id"], [change_time(TIMES).desc_nulls_last(), F.col("etl_date").desc()])
    rows = rows.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("dwd_insert_time", "dwd_modify_time")})
    return audit(stamp_partition(rows, etl_date), user, now)


def repair_missed_changes(wh: Warehouse, sources: dict[str, DataFrame], etl_date: str,
                          now: str | dt.datetime | None = None, user: str = MERGE_USER) -> DataFrame:
    """Load all missing rows into partition ``etl_date``, rebuild both dimensions' snapshots of it.

    Returns a row for every missing source row. What was found is written before anything is
    loaded, and rows of the partition with other ids stay, so the repair can be run again: it
    then loads what a stopped run left out, or nothing.
    """
    work, reports = fresh_dir(wh.spark, "missed-changes"), []
    for source, ods, dim, columns in REPAIRED:
        missing_changes(sources[source], wh.read(ods)).write.parquet(f"{work}/{source}")
        missing = wh.spark.read.parquet(f"{work}/{source}")
        batch = latest_per_key(missing, ["id"], [F.col("change_time").desc_nulls_last()])
        upsert(wh.spark, stamp_partition(batch, etl_date).select(*wh.read(ods).columns), wh.spec(ods), merge=True)
        replace_partition(newest_versions(wh.read(ods), etl_date, now, user).select(*columns), wh.spec(dim), etl_date)
        reports.append(missing.select(F.lit(source).alias("table_name"), "id", "reason", "change_time", "ods_time"))
    return reports[0].unionByName(reports[1])


def repair_missed_changes_job(spark: SparkSession, export_dir: str, etl_date: str = "20201231",
                              now: str = "2021-01-01 01:00:00") -> DataFrame:
    """Repair a warehouse seeded from the exported ODS tables."""
    wh = Warehouse(spark, fresh_dir(spark, "repair")).load_exports(export_dir, ["ods_user_info", "ods_sku_info"])
    sources = {name: read_export(spark, export_dir, name) for name, *_ in REPAIRED}
    return repair_missed_changes(wh, sources, etl_date, now)


def _missing_sql(source: str) -> str:
    return f"""
SELECT '{source}' AS table_name, s.id, CASE WHEN o.id IS NULL THEN 'new' ELSE 'changed' END AS reason,
       coalesce(s.operate_time, s.create_time) AS change_time, o.ods_time
FROM {source} s LEFT JOIN (SELECT id, max(coalesce(operate_time, create_time)) AS ods_time FROM ods_{source} GROUP BY id) o ON s.id = o.id
WHERE s.id IS NOT NULL AND (o.id IS NULL OR coalesce(s.operate_time, s.create_time) > coalesce(o.ods_time, TIMESTAMP '0001-01-01'))"""


REPAIR_MISSED_CHANGES_SQL = _missing_sql("user_info") + "\nUNION ALL" + _missing_sql("sku_info")
