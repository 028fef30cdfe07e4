"""Incremental loads from the shop database into the day-partitioned ODS tables.

The bookmark (high-water mark) is the greatest change time already in ODS, computed
over every partition except the one being loaded, so a rerun for the same day sees
the same bookmark. It is a single typed value, and the source filter is written as
plain comparisons (``op > m OR (op IS NULL AND create > m)``) so a database source
receives it in its WHERE clause. The load then replaces its ODS partition, which is
idempotent whether an earlier run for that day stopped part way or finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.incremental import backfill, bookmark, rows_after
from emporia.operators.partitions import partition, stamp_partition
from emporia.operators.windows import latest_per_key
from emporia.session import fresh_dir
from emporia.sources.schemas import SKU_COLUMNS, USER_COLUMNS
from emporia.sources.sinks import replace_partition
from emporia.sources.tables import read_export
from emporia.sources.warehouse import Warehouse

USER_TIMES = ("operate_time", "create_time")
SKU_TIMES = ("create_time",)
ODS_USER_COLUMNS = USER_COLUMNS + ["etl_date"]
ODS_SKU_COLUMNS = SKU_COLUMNS + ["etl_date"]


def user_delta(source: DataFrame, ods: DataFrame | None, etl_date: str) -> DataFrame:
    """Source users changed after the ODS bookmark, ``operate_time`` backfilled."""
    mark = None if ods is None else bookmark(ods, USER_TIMES, etl_date)
    rows = backfill(rows_after(source, USER_TIMES, mark), "operate_time", "create_time")
    return stamp_partition(rows, etl_date).select(*ODS_USER_COLUMNS)


def sku_delta(source: DataFrame, ods: DataFrame | None, etl_date: str) -> DataFrame:
    """Source SKUs created after the ODS bookmark; edits of older SKUs are not seen."""
    mark = None if ods is None else bookmark(ods, SKU_TIMES, etl_date)
    return stamp_partition(rows_after(source, SKU_TIMES, mark), etl_date).select(*ODS_SKU_COLUMNS)


def run_ingest_users(wh: Warehouse, source: DataFrame, etl_date: str) -> DataFrame:
    """Load the user delta into ``ods_user_info`` partition ``etl_date``; return it."""
    spec = wh.spec("ods_user_info")
    delta = user_delta(source, wh.read("ods_user_info"), etl_date)
    replace_partition(latest_per_key(delta, ["id"], [F.col("operate_time").desc_nulls_last()]), spec, etl_date)
    return partition(wh.read("ods_user_info"), etl_date)


def run_ingest_skus(wh: Warehouse, source: DataFrame, etl_date: str) -> DataFrame:
    """Load the SKU delta into ``ods_sku_info`` partition ``etl_date``; return it."""
    spec = wh.spec("ods_sku_info")
    delta = sku_delta(source, wh.read("ods_sku_info"), etl_date)
    replace_partition(latest_per_key(delta, ["id"], [F.col("create_time").desc_nulls_last()]), spec, etl_date)
    return partition(wh.read("ods_sku_info"), etl_date)


# ---- jobs over an export folder -------------------------------------------------------

def _seeded(spark: SparkSession, export_dir: str, names: list[str], label: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label)).load_exports(export_dir, names)


def ingest_users_job(spark: SparkSession, export_dir: str, etl_date: str = "20201231") -> DataFrame:
    """Load the 2020-12-31 user delta into a seeded ODS table and return it."""
    wh = _seeded(spark, export_dir, ["ods_user_info"], "ingest-users")
    return run_ingest_users(wh, read_export(spark, export_dir, "user_info"), etl_date)


def ingest_users_restart_job(spark: SparkSession, export_dir: str,
                             etl_date: str = "20201231") -> DataFrame:
    """Run the user load twice for the same day; the partition holds one clean load."""
    wh = _seeded(spark, export_dir, ["ods_user_info"], "ingest-users-rerun")
    source = read_export(spark, export_dir, "user_info")
    run_ingest_users(wh, source, etl_date)
    return run_ingest_users(wh, source, etl_date)


def initial_load_users_job(spark: SparkSession, export_dir: str,
                           etl_date: str = "20201231") -> DataFrame:
    """First load into a missing ODS table: every source row, backfilled."""
    wh = Warehouse(spark, fresh_dir(spark, "initial-load"))
    return run_ingest_users(wh, read_export(spark, export_dir, "user_info"), etl_date)


def ingest_skus_job(spark: SparkSession, export_dir: str, etl_date: str = "20201231") -> DataFrame:
    """Load the 2020-12-31 SKU delta into a seeded ODS table and return it."""
    wh = _seeded(spark, export_dir, ["ods_sku_info"], "ingest-skus")
    return run_ingest_skus(wh, read_export(spark, export_dir, "sku_info"), etl_date)


def ingest_skus_restart_job(spark: SparkSession, export_dir: str,
                            etl_date: str = "20201231") -> DataFrame:
    """Run the SKU load twice for the same day; the partition holds one clean load."""
    wh = _seeded(spark, export_dir, ["ods_sku_info"], "ingest-skus-rerun")
    source = read_export(spark, export_dir, "sku_info")
    run_ingest_skus(wh, source, etl_date)
    return run_ingest_skus(wh, source, etl_date)


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

_USER_SELECT = ("id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender, "
                "create_time, coalesce(operate_time, create_time) AS operate_time, status, "
                "'20201231' AS etl_date")

INGEST_USERS_SQL = f"""
WITH m AS (SELECT max(coalesce(operate_time, create_time)) AS mark
           FROM ods_user_info WHERE etl_date <> '20201231')
SELECT {_USER_SELECT}
FROM user_info CROSS JOIN m
WHERE m.mark IS NULL OR coalesce(operate_time, create_time) > m.mark"""

INITIAL_LOAD_USERS_SQL = f"SELECT {_USER_SELECT} FROM user_info"

INGEST_SKUS_SQL = """
WITH m AS (SELECT max(create_time) AS mark FROM ods_sku_info WHERE etl_date <> '20201231')
SELECT id, spu_id, price, sku_name, sku_desc, weight, tm_id, category3_id, sku_default_img,
       is_sale, create_time, operate_time, '20201231' AS etl_date
FROM sku_info CROSS JOIN m
WHERE m.mark IS NULL OR create_time > m.mark"""
