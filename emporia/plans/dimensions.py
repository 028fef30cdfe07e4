"""Dimension snapshots: merging a day's ODS delta into the newest prior snapshot.

The base is the snapshot with the greatest ``etl_date`` strictly before the day being
built, never a snapshot of that day itself, so a rerun or a backfill of a day whose
snapshot was left incomplete rebuilds it from the same inputs. The new snapshot
replaces its partition whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators.audit import audit
from emporia.operators.aggregates import change_time
from emporia.operators.partitions import latest_partition, partition, stamp_partition
from emporia.operators.windows import latest_per_key
from emporia.session import fresh_dir
from emporia.sources.schemas import SKU_COLUMNS, USER_COLUMNS, columns_of
from emporia.sources.sinks import replace_partition
from emporia.sources.warehouse import Warehouse

DIM_USER_SOURCE = [c for c in USER_COLUMNS if c != "status"]
DIM_USER_COLUMNS = columns_of("dim_user_info")
DIM_SKU_COLUMNS = columns_of("dim_sku_info")
MERGE_DATE, MERGE_NOW, MERGE_USER = "20201228", "2020-12-29 01:00:00", "user1"

_SRC = "_from_ods"


def _stored(base: DataFrame, source_cols: list[str]) -> DataFrame:
    return base.select(*source_cols, "dwd_insert_time", "dwd_modify_time", F.lit(0).alias(_SRC))


def _split(delta: DataFrame, base: DataFrame, source_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """The pool to rank (the day's ODS rows and the base rows of their ids) and the rest.

    Only ids in the day's delta can change, so the rest of the base snapshot passes
    through without being shuffled: it is split off by joins against the delta's ids,
    which Spark broadcasts when the delta is small (its size is checked at run time).
    """
    ids = delta.select("id").distinct()
    incoming = delta.select(*source_cols, *[F.lit(None).cast(base.schema[c].dataType).alias(c)
                                            for c in ("dwd_insert_time", "dwd_modify_time")],
                            F.lit(1).alias(_SRC))
    touched = _stored(base.join(ids, "id", "left_semi"), source_cols)
    untouched = _stored(base.join(ids, "id", "left_anti"), source_cols)
    return incoming.unionByName(touched), untouched


def merge_dim_user(ods: DataFrame, dim: DataFrame, etl_date: str,
                   now: str | dt.datetime | None = None, user: str = MERGE_USER,
                   keep_insert_time: bool = False) -> DataFrame:
    """The user snapshot of ``etl_date``: per id the newest ``operate_time`` wins.

    NULL times rank lowest and the ODS row wins a tie. Every row gets ``now`` as its
    modify time. An updated user gets ``now`` as insert time too, unless
    ``keep_insert_time`` carries forward the time it had in the base snapshot.
    """
    pool, untouched = _split(partition(ods, etl_date), latest_partition(dim, before=etl_date),
                             DIM_USER_SOURCE)
    if keep_insert_time:
        first_seen = F.max(F.when(F.col(_SRC) == 0, F.col("dwd_insert_time")))
        pool = pool.withColumn("dwd_insert_time", first_seen.over(Window.partitionBy("id")))
    winners = latest_per_key(pool, ["id"], [F.col("operate_time").desc_nulls_last(),
                                            F.col(_SRC).desc()])
    # An ODS winner carries no insert time, so it is stamped with ``now``.
    snapshot = winners.unionByName(untouched)
    return audit(stamp_partition(snapshot, etl_date), user, now, "always").select(*DIM_USER_COLUMNS)


def merge_dim_sku(ods: DataFrame, dim: DataFrame, etl_date: str,
                  now: str | dt.datetime | None = None, user: str = MERGE_USER) -> DataFrame:
    """The SKU snapshot of ``etl_date``: per id the newest ``create_time`` wins.

    Audit times are kept where the winner has them and set to ``now`` only where NULL.
    """
    pool, untouched = _split(partition(ods, etl_date), latest_partition(dim, before=etl_date),
                             SKU_COLUMNS)
    winners = latest_per_key(pool, ["id"], [F.col("create_time").desc_nulls_last(),
                                            F.col(_SRC).desc()])
    snapshot = winners.unionByName(untouched)
    return audit(stamp_partition(snapshot, etl_date), user, now, "if_null").select(*DIM_SKU_COLUMNS)


def rebuild_dim_user(ods: DataFrame, etl_date: str, now: str | dt.datetime | None = None,
                     user: str = MERGE_USER) -> DataFrame:
    """A user snapshot from the whole ODS history up to ``etl_date``, snapshots ignored."""
    pool = ods.filter(F.col("etl_date") <= etl_date)
    order = [change_time(("operate_time", "create_time")).desc_nulls_last(),
             F.col("etl_date").desc()]
    winners = latest_per_key(pool, ["id"], order)
    winners = (winners.withColumn("operate_time", change_time(("operate_time", "create_time")))
                      .withColumn("dwd_insert_time", F.lit(None).cast("timestamp_ntz"))
                      .withColumn("dwd_modify_time", F.lit(None).cast("timestamp_ntz")))
    return audit(stamp_partition(winners, etl_date), user, now, "always").select(*DIM_USER_COLUMNS)


# ---- warehouse runs ---------------------------------------------------------------------

def run_merge_dim_user(wh: Warehouse, etl_date: str, now=None, user: str = MERGE_USER,
                       keep_insert_time: bool = False) -> DataFrame:
    """Write the user snapshot of ``etl_date`` into the warehouse and return it."""
    snapshot = merge_dim_user(wh.read("ods_user_info"), wh.read("dim_user_info"), etl_date, now,
                              user, keep_insert_time)
    replace_partition(snapshot, wh.spec("dim_user_info"), etl_date)
    return partition(wh.read("dim_user_info"), etl_date)


def run_merge_dim_sku(wh: Warehouse, etl_date: str, now=None, user: str = MERGE_USER) -> DataFrame:
    """Write the SKU snapshot of ``etl_date`` into the warehouse and return it."""
    snapshot = merge_dim_sku(wh.read("ods_sku_info"), wh.read("dim_sku_info"), etl_date, now, user)
    replace_partition(snapshot, wh.spec("dim_sku_info"), etl_date)
    return partition(wh.read("dim_sku_info"), etl_date)


def _seeded(spark: SparkSession, export_dir: str, names: list[str], label: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label)).load_exports(export_dir, names)


_USER_TABLES = ["ods_user_info", "dim_user_info"]
_SKU_TABLES = ["ods_sku_info", "dim_sku_info"]


def merge_dim_user_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Merge the 2020-12-28 ODS user delta into a new user snapshot."""
    wh = _seeded(spark, export_dir, _USER_TABLES, "merge-user")
    return run_merge_dim_user(wh, MERGE_DATE, MERGE_NOW)


def merge_dim_user_keep_insert_time_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """As ``merge_dim_user_job``, updated users keeping their insert time."""
    wh = _seeded(spark, export_dir, _USER_TABLES, "merge-user-keep")
    return run_merge_dim_user(wh, MERGE_DATE, MERGE_NOW, keep_insert_time=True)


def merge_dim_user_restart_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the user merge twice for the same day; the snapshot equals one clean run."""
    wh = _seeded(spark, export_dir, _USER_TABLES, "merge-user-rerun")
    run_merge_dim_user(wh, MERGE_DATE, MERGE_NOW)
    return run_merge_dim_user(wh, MERGE_DATE, MERGE_NOW)


def merge_dim_user_backfill_job(spark: SparkSession, export_dir: str,
                                etl_date: str = "20201227") -> DataFrame:
    """Rebuild a day whose snapshot an interrupted run left incomplete."""
    wh = _seeded(spark, export_dir, _USER_TABLES, "merge-user-backfill")
    return run_merge_dim_user(wh, etl_date, MERGE_NOW)


def merge_dim_sku_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Merge the 2020-12-28 ODS SKU delta into a new SKU snapshot."""
    wh = _seeded(spark, export_dir, _SKU_TABLES, "merge-sku")
    return run_merge_dim_sku(wh, MERGE_DATE, MERGE_NOW)


def merge_dim_sku_restart_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run the SKU merge twice for the same day; the snapshot equals one clean run."""
    wh = _seeded(spark, export_dir, _SKU_TABLES, "merge-sku-rerun")
    run_merge_dim_sku(wh, MERGE_DATE, MERGE_NOW)
    return run_merge_dim_sku(wh, MERGE_DATE, MERGE_NOW)


def rebuild_dim_user_from_ods_job(spark: SparkSession, export_dir: str,
                                  etl_date: str = "20201230",
                                  now: str = "2020-12-31 01:00:00") -> DataFrame:
    """Rebuild a user snapshot from the whole ODS history up to a day."""
    wh = _seeded(spark, export_dir, _USER_TABLES, "rebuild-user")
    snapshot = rebuild_dim_user(wh.read("ods_user_info"), etl_date, now)
    replace_partition(snapshot, wh.spec("dim_user_info"), etl_date)
    return partition(wh.read("dim_user_info"), etl_date)


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

_U = ("id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender, "
      "create_time, operate_time")
_S = ("id, spu_id, price, sku_name, sku_desc, weight, tm_id, category3_id, sku_default_img, "
      "is_sale, create_time, operate_time")
_NOW = "TIMESTAMP '2020-12-29 01:00:00'"


def _merge_user_sql(etl_date: str, keep_insert_time: bool) -> str:
    insert = ("coalesce(base_insert, " + _NOW + ")" if keep_insert_time
              else f"CASE WHEN src = 0 THEN ins ELSE {_NOW} END")
    return f"""
WITH base AS (SELECT * FROM dim_user_info WHERE etl_date =
               (SELECT max(etl_date) FROM dim_user_info WHERE etl_date < '{etl_date}')),
pool AS (
  SELECT {_U}, CAST(NULL AS TIMESTAMP) AS ins, 1 AS src
  FROM ods_user_info WHERE etl_date = '{etl_date}'
  UNION ALL
  SELECT {_U}, dwd_insert_time, 0 FROM base),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST, src DESC) AS rn,
         max(CASE WHEN src = 0 THEN ins END) OVER (PARTITION BY id) AS base_insert
  FROM pool)
SELECT {_U}, '{etl_date}' AS etl_date, 'user1' AS dwd_insert_user, {insert} AS dwd_insert_time,
       'user1' AS dwd_modify_user, {_NOW} AS dwd_modify_time
FROM ranked WHERE rn = 1"""


MERGE_DIM_USER_SQL = _merge_user_sql("20201228", False)
MERGE_DIM_USER_KEEP_INSERT_TIME_SQL = _merge_user_sql("20201228", True)
MERGE_DIM_USER_BACKFILL_SQL = _merge_user_sql("20201227", False)

MERGE_DIM_SKU_SQL = f"""
WITH base AS (SELECT * FROM dim_sku_info WHERE etl_date =
               (SELECT max(etl_date) FROM dim_sku_info WHERE etl_date < '20201228')),
pool AS (
  SELECT {_S}, CAST(NULL AS TIMESTAMP) AS ins, CAST(NULL AS TIMESTAMP) AS mod, 1 AS src
  FROM ods_sku_info WHERE etl_date = '20201228'
  UNION ALL
  SELECT {_S}, dwd_insert_time, dwd_modify_time, 0 FROM base),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id
                     ORDER BY create_time DESC NULLS LAST, src DESC) AS rn FROM pool)
SELECT {_S}, '20201228' AS etl_date, 'user1' AS dwd_insert_user,
       coalesce(ins, {_NOW}) AS dwd_insert_time, 'user1' AS dwd_modify_user,
       coalesce(mod, {_NOW}) AS dwd_modify_time
FROM ranked WHERE rn = 1"""

REBUILD_DIM_USER_FROM_ODS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY coalesce(operate_time, create_time) DESC NULLS LAST, etl_date DESC) AS rn
  FROM ods_user_info WHERE etl_date <= '20201230')
SELECT id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender,
       create_time, coalesce(operate_time, create_time) AS operate_time, '20201230' AS etl_date,
       'user1' AS dwd_insert_user, TIMESTAMP '2020-12-31 01:00:00' AS dwd_insert_time,
       'user1' AS dwd_modify_user, TIMESTAMP '2020-12-31 01:00:00' AS dwd_modify_time
FROM ranked WHERE rn = 1"""
