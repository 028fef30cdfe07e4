"""The nightly run: load ODS, merge dimensions, refresh the monthly summary.

Steps run in dependency order and a failing step raises, so no later step runs on
partial input. Each load and merge replaces only its own partition and the summary is
rebuilt over all order lines, so the whole run can simply be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia.functions.dates import default_etl_date
from emporia.plans.consumption import (PROVINCE_MONTH_CONSUMPTION_SQL, SUMMARY_TABLE,
                                       province_month_consumption, write_summary)
from emporia.plans.dimensions import MERGE_USER, run_merge_dim_sku, run_merge_dim_user
from emporia.plans.ingest import run_ingest_skus, run_ingest_users
from emporia.session import fresh_dir
from emporia.sources.tables import read_export
from emporia.sources.warehouse import Warehouse

REPORT_DDL = "table_name STRING, etl_date STRING, row_count BIGINT"


def daily_run(wh: Warehouse, user_source: DataFrame, sku_source: DataFrame, fact: DataFrame,
              province: DataFrame, region: DataFrame, etl_date: str | None = None,
              now: str | dt.datetime | None = None, user: str = MERGE_USER) -> DataFrame:
    """Run the five jobs for one day and report the rows each wrote.

    Without ``etl_date`` the run loads yesterday; without ``now`` the audit time is the
    current time.
    """
    etl_date = etl_date or default_etl_date()
    counts = [
        ("ods_user_info", etl_date, run_ingest_users(wh, user_source, etl_date).count()),
        ("ods_sku_info", etl_date, run_ingest_skus(wh, sku_source, etl_date).count()),
        ("dim_user_info", etl_date, run_merge_dim_user(wh, etl_date, now, user).count()),
        ("dim_sku_info", etl_date, run_merge_dim_sku(wh, etl_date, now, user).count()),
    ]
    summary = write_summary(wh.spark, province_month_consumption(fact, province, region), wh.path(SUMMARY_TABLE))
    counts.append((SUMMARY_TABLE, None, summary.count()))
    return wh.spark.createDataFrame(counts, REPORT_DDL)


def daily_warehouse_run_job(spark: SparkSession, export_dir: str, etl_date: str = "20201231",
                            now: str = "2021-01-01 01:00:00") -> DataFrame:
    """Seed a warehouse from the exports, run one day and report rows written."""
    wh = Warehouse(spark, fresh_dir(spark, "daily")).load_exports(
        export_dir, ["ods_user_info", "ods_sku_info", "dim_user_info", "dim_sku_info"])
    return daily_run(wh, read_export(spark, export_dir, "user_info"),
                     read_export(spark, export_dir, "sku_info"),
                     read_export(spark, export_dir, "fact_order_detail"),
                     read_export(spark, export_dir, "dim_province"),
                     read_export(spark, export_dir, "dim_region"), etl_date, now)


def _daily_sql() -> str:
    return f"""
WITH um AS (SELECT max(coalesce(operate_time, create_time)) AS mark
            FROM ods_user_info WHERE etl_date <> '20201231'),
u AS (SELECT id FROM user_info, um
      WHERE um.mark IS NULL OR coalesce(operate_time, create_time) > um.mark),
sm AS (SELECT max(create_time) AS mark FROM ods_sku_info WHERE etl_date <> '20201231'),
s AS (SELECT id FROM sku_info, sm WHERE sm.mark IS NULL OR create_time > sm.mark),
du AS (SELECT id FROM u UNION SELECT id FROM dim_user_info WHERE etl_date =
        (SELECT max(etl_date) FROM dim_user_info WHERE etl_date < '20201231')),
ds AS (SELECT id FROM s UNION SELECT id FROM dim_sku_info WHERE etl_date =
        (SELECT max(etl_date) FROM dim_sku_info WHERE etl_date < '20201231'))
SELECT 'ods_user_info' AS table_name, '20201231' AS etl_date, (SELECT count(*) FROM u) AS row_count
UNION ALL SELECT 'ods_sku_info', '20201231', (SELECT count(*) FROM s)
UNION ALL SELECT 'dim_user_info', '20201231', (SELECT count(*) FROM du)
UNION ALL SELECT 'dim_sku_info', '20201231', (SELECT count(*) FROM ds)
UNION ALL SELECT 'province_consumption_day_aggr', NULL,
                 (SELECT count(*) FROM ({PROVINCE_MONTH_CONSUMPTION_SQL}))"""


DAILY_WAREHOUSE_RUN_SQL = _daily_sql()
