"""Inspecting warehouse tables: current snapshots, partitions, bookmarks, key ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.aggregates import high_water_mark
from emporia.operators.partitions import (key_range, latest_partition, partition, partition_counts,
                                         partitions_other_than)
from emporia.session import fresh_dir, materialize
from emporia.sources.sinks import attach_partition, in_folder, register_table, write_table
from emporia.sources.tables import read_export
from emporia.sources.warehouse import Warehouse

DIMENSIONS = ["dim_user_info", "dim_sku_info", "dim_province", "dim_region"]


def newest_partition_count(name: str, dim: DataFrame) -> DataFrame:
    """One row: table name, its newest etl_date and the rows in that snapshot."""
    return latest_partition(dim).agg(F.lit(name).alias("table_name"),
                                     F.max("etl_date").alias("etl_date"),
                                     F.count(F.lit(1)).alias("row_count"))


def dim_partition_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest etl_date and its row count for each named table."""
    counts = [newest_partition_count(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def partition_list(spark: SparkSession, wh: Warehouse, name: str, table: str | None = None) -> DataFrame:
    """Register a table partitioned by etl_date, discover its partitions, count each.

    A catalog entry that did not exist before is removed once the list is made.
    """
    table = table or name
    known = spark.catalog.tableExists(table)
    shown = register_table(spark, table, wh.spec(name))
    counts = partition_counts(spark.table(table)).select(
        F.concat(F.lit("etl_date="), F.col("etl_date")).alias("partition"), "row_count")
    listed = materialize(shown.join(counts, "partition", "left").select(
        "partition", F.coalesce("row_count", F.lit(0)).alias("row_count")))
    if not known:
        spark.sql(f"DROP TABLE {table}")  # the catalog entry of this run; the folder stays
    return listed


def attached_partition_list(spark: SparkSession, wh: Warehouse, name: str, etl_date: str, location: str,
                            table: str) -> DataFrame:
    """Attach a day that was delivered to ``location`` to a registered table and list all partitions.

    ``attached`` tells the partitions that lie outside the table's own folder. Partitions
    without rows are not listed. A catalog entry that did not exist before is removed again.
    """
    known = spark.catalog.tableExists(table)
    register_table(spark, table, wh.spec(name))
    attach_partition(spark, table, "etl_date", etl_date, location)
    listed = materialize(spark.table(table).select("etl_date", (~in_folder(wh.path(name))).alias("attached"))
                              .groupBy("etl_date").agg(F.count(F.lit(1)).alias("row_count"), F.max("attached").alias("attached"))
                              .select(F.concat(F.lit("etl_date="), "etl_date").alias("partition"), "row_count", "attached"))
    if not known:
        spark.sql(f"DROP TABLE {table}")  # the catalog entry of this run; both folders stay
    return listed


# ---- jobs over an export folder -------------------------------------------------------

def dim_user_current_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every row of the newest user snapshot."""
    return latest_partition(read_export(spark, export_dir, "dim_user_info"))


def dim_sku_current_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Every row of the newest SKU snapshot."""
    return latest_partition(read_export(spark, export_dir, "dim_sku_info"))


def sku_key_range_check_job(spark: SparkSession, export_dir: str, lo: int = 15,
                            hi: int = 20) -> DataFrame:
    """Current SKU snapshot rows with ``lo < id <= hi``."""
    return key_range(latest_partition(read_export(spark, export_dir, "dim_sku_info")), "id", lo, hi)


def ods_user_high_water_mark_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ODS user bookmark: the latest first-non-NULL change time."""
    return high_water_mark(read_export(spark, export_dir, "ods_user_info"),
                           ("operate_time", "create_time"))


def ods_sku_high_water_mark_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ODS SKU bookmark: the latest create_time."""
    return high_water_mark(read_export(spark, export_dir, "ods_sku_info"), ("create_time",))


def dim_partition_count_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Newest snapshot and its row count for each dimension table."""
    return dim_partition_count({n: read_export(spark, export_dir, n) for n in DIMENSIONS})


def ods_partition_list_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Register the seeded ODS user table and list its partitions with counts."""
    root = fresh_dir(spark, "catalog")
    wh = Warehouse(spark, root).load_exports(export_dir, ["ods_user_info"])
    return partition_list(spark, wh, "ods_user_info")


def ods_sku_partition_list_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Register the seeded ODS SKU table and list its partitions with counts."""
    root = fresh_dir(spark, "catalog-sku")
    wh = Warehouse(spark, root).load_exports(export_dir, ["ods_sku_info"])
    return partition_list(spark, wh, "ods_sku_info")


def ods_attach_partition_job(spark: SparkSession, export_dir: str, etl_date: str = "20201230") -> DataFrame:
    """Attach a day's user delta, delivered to a folder of its own, to the ODS user table."""
    root = fresh_dir(spark, "attached")
    wh, ods = Warehouse(spark, root), read_export(spark, export_dir, "ods_user_info")
    write_table(partitions_other_than(ods, etl_date), wh.path("ods_user_info"), partition_by=["etl_date"])
    delivered = f"{root}/delivered/{etl_date}"
    write_table(partition(ods, etl_date).drop("etl_date"), delivered)
    table = "ods_user_info_" + root.rpartition("-")[2]
    return attached_partition_list(spark, wh, "ods_user_info", etl_date, delivered, table)


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

DIM_USER_CURRENT_SQL = """
SELECT * FROM dim_user_info WHERE etl_date = (SELECT max(etl_date) FROM dim_user_info)"""

DIM_SKU_CURRENT_SQL = """
SELECT * FROM dim_sku_info WHERE etl_date = (SELECT max(etl_date) FROM dim_sku_info)"""

SKU_KEY_RANGE_CHECK_SQL = DIM_SKU_CURRENT_SQL + " AND id > 15 AND id <= 20"

ODS_USER_HIGH_WATER_MARK_SQL = """
SELECT max(coalesce(operate_time, create_time)) AS max_time FROM ods_user_info"""

ODS_SKU_HIGH_WATER_MARK_SQL = "SELECT max(create_time) AS max_time FROM ods_sku_info"

DIM_PARTITION_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, etl_date, count(*) AS row_count FROM {t} "
    f"WHERE etl_date = (SELECT max(etl_date) FROM {t}) GROUP BY etl_date" for t in DIMENSIONS)

ODS_PARTITION_LIST_SQL = """
SELECT 'etl_date=' || etl_date AS partition, count(*) AS row_count
FROM ods_user_info GROUP BY etl_date"""

ODS_SKU_PARTITION_LIST_SQL = """
SELECT 'etl_date=' || etl_date AS partition, count(*) AS row_count
FROM ods_sku_info GROUP BY etl_date"""

ODS_ATTACH_PARTITION_SQL = """
SELECT 'etl_date=' || etl_date AS partition, count(*) AS row_count, etl_date = '20201230' AS attached
FROM ods_user_info GROUP BY etl_date"""
