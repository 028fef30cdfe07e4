"""Data-quality checks: quarantine, duplicate loads, missed updates, reconciliation.

Each check returns a DataFrame so that it can be written, counted or alerted on,
rather than printed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.aggregates import change_time
from emporia.operators.partitions import latest_partition, partition
from emporia.session import fresh_dir
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_export

USER_TIMES = ("operate_time", "create_time")


def orphan_order_lines(fact: DataFrame, orders: DataFrame, province: DataFrame,
                       region: DataFrame) -> DataFrame:
    """One row per order line and failed check: no_province, no_region or no_order."""
    provinces = latest_partition(province).select(F.col("id").alias("province_id"),
                                                  F.lit(True).alias("_has_province"))
    regions = latest_partition(region).select(F.col("id").alias("region_id"),
                                              F.lit(True).alias("_has_region"))
    heads = orders.select("order_id", F.lit(True).alias("_has_order"))
    flagged = (fact.select("id", "order_id", "province_id", "region_id")
               .join(provinces, "province_id", "left")
               .join(regions, "region_id", "left")
               .join(heads, "order_id", "left"))
    reasons = F.array(F.when(F.col("_has_province").isNull(), F.lit("no_province")),
                      F.when(F.col("_has_region").isNull(), F.lit("no_region")),
                      F.when(F.col("_has_order").isNull(), F.lit("no_order")))
    return (flagged.select("id", "order_id", F.explode(F.filter(reasons, lambda r: r.isNotNull()))
                           .alias("reason")))


def duplicate_order_lines(fact: DataFrame) -> DataFrame:
    """Line ids loaded more than once, their copy count and whether the copies agree.

    Ids are counted first (combining map-side); only rows of repeated ids are then
    compared column by column, with NULL equal to NULL.
    """
    repeated = fact.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = fact.join(repeated, "id")
    versions = rows.groupBy("id", "copies").agg(
        F.countDistinct(F.struct(*[F.col(c) for c in fact.columns])).alias("_versions"))
    return versions.select("id", "copies", (F.col("_versions") == 1).alias("identical"))


def ods_copies(ods: DataFrame) -> DataFrame:
    """Each id's row from its newest ODS partition."""
    newest = ods.groupBy("id").agg(F.max("etl_date").alias("etl_date"))
    return ods.join(newest, ["id", "etl_date"])


def missed_sku_updates(source: DataFrame, ods: DataFrame) -> DataFrame:
    """Source SKUs edited after their newest ODS copy (a create_time load skips them)."""
    copies = ods_copies(ods).select("id", F.col("price").alias("ods_price"),
                                    change_time(("operate_time", "create_time")).alias("_copy_time"))
    return (source.select("id", "operate_time", F.col("price").alias("source_price"))
                  .join(copies, "id")
                  .where(F.col("operate_time").isNotNull() & (F.col("operate_time") > F.col("_copy_time")))
                  .select("id", "operate_time", "source_price", "ods_price"))


def late_rows_missed(source: DataFrame, ods: DataFrame) -> DataFrame:
    """Source users at or below the ODS bookmark whose version never reached ODS."""
    mark = ods.agg(F.max(change_time(USER_TIMES))).scalar()
    versions = ods.select("id", change_time(USER_TIMES).alias("change_time")).distinct()
    ids = ods.select("id").distinct().withColumn("in_ods", F.lit(True))
    users = source.select("id", change_time(USER_TIMES).alias("change_time"))
    return (users.where(F.col("change_time") <= mark)
                 .join(versions, ["id", "change_time"], "left_anti")
                 .join(ids, "id", "left")
                 .select("id", "change_time", F.coalesce("in_ods", F.lit(False)).alias("in_ods")))


def source_ods_reconciliation(source: DataFrame, ods: DataFrame) -> DataFrame:
    """Per user in either table: both change times and how they compare."""
    src = source.select("id", change_time(USER_TIMES).alias("source_time"), F.lit(True).alias("_s"))
    latest = ods.groupBy("id").agg(F.max(change_time(USER_TIMES)).alias("ods_time"),
                                   F.lit(True).alias("_o"))
    both = src.join(latest, "id", "full")
    status = (F.when(F.col("_o").isNull(), "source_only")
               .when(F.col("_s").isNull(), "ods_only")
               .when(F.col("source_time") > F.col("ods_time"), "source_newer")
               .when(F.col("source_time") < F.col("ods_time"), "ods_newer")
               .otherwise("same"))
    return both.select("id", "source_time", "ods_time", status.alias("status"))


def ods_key_versions(ods: DataFrame) -> DataFrame:
    """Per ODS user: how many partitions hold it, the first and last, the last change."""
    return ods.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("etl_date").alias("first_etl_date"),
        F.max("etl_date").alias("last_etl_date"),
        F.max_by("operate_time", "etl_date").alias("last_operate_time"))


def dim_snapshot_diff(dim: DataFrame, old: str, new: str) -> DataFrame:
    """Ids added, removed or changed between two snapshots, audit columns ignored."""
    compared = [c for c in dim.columns if c != "etl_date" and not c.startswith("dwd_")]
    a = partition(dim, old).select(*[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_old"))
    b = partition(dim, new).select(*[F.col(c).alias(f"n_{c}") for c in compared], F.lit(True).alias("_new"))
    both = a.join(b, F.col("o_id") == F.col("n_id"), "full")
    differs: Column = reduce(lambda x, y: x | y,
                             [~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in compared[1:]])
    change = (F.when(F.col("_old").isNull(), "added")
               .when(F.col("_new").isNull(), "removed")
               .when(differs, "changed"))
    return (both.select(F.coalesce("o_id", "n_id").alias("id"), change.alias("change"))
                .where(F.col("change").isNotNull()))


# ---- jobs over an export folder -------------------------------------------------------

def orphan_order_lines_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the failing lines to a quarantine folder and return them."""
    bad = orphan_order_lines(read_export(spark, export_dir, "fact_order_detail"),
                             read_export(spark, export_dir, "fact_order_info"),
                             read_export(spark, export_dir, "dim_province"),
                             read_export(spark, export_dir, "dim_region"))
    path = fresh_dir(spark, "quarantine")
    write_table(bad, path, "overwrite", ["reason"])
    return spark.read.schema("id BIGINT, order_id BIGINT, reason STRING").parquet(path)


def duplicate_order_lines_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Repeated order-line ids of the exported fact table."""
    return duplicate_order_lines(read_export(spark, export_dir, "fact_order_detail"))


def missed_sku_updates_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Source SKU edits that the create_time load never picked up."""
    return missed_sku_updates(read_export(spark, export_dir, "sku_info"),
                              read_export(spark, export_dir, "ods_sku_info"))


def late_rows_missed_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Source users below the ODS bookmark whose version never reached ODS."""
    return late_rows_missed(read_export(spark, export_dir, "user_info"),
                            read_export(spark, export_dir, "ods_user_info"))


def source_ods_reconciliation_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Source and ODS change times per user, classified."""
    return source_ods_reconciliation(read_export(spark, export_dir, "user_info"),
                                     read_export(spark, export_dir, "ods_user_info"))


def ods_key_versions_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Partitions holding each ODS user, first, last and last change time."""
    return ods_key_versions(read_export(spark, export_dir, "ods_user_info"))


def dim_snapshot_diff_job(spark: SparkSession, export_dir: str, old: str = "20201226",
                          new: str = "20201227") -> DataFrame:
    """Users added, removed or changed between two user snapshots."""
    return dim_snapshot_diff(read_export(spark, export_dir, "dim_user_info"), old, new)


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

ORPHAN_ORDER_LINES_SQL = """
WITH p AS (SELECT id FROM dim_province WHERE etl_date = (SELECT max(etl_date) FROM dim_province)),
r AS (SELECT id FROM dim_region WHERE etl_date = (SELECT max(etl_date) FROM dim_region))
SELECT id, order_id, 'no_province' AS reason FROM fact_order_detail f
WHERE f.province_id IS NULL OR f.province_id NOT IN (SELECT id FROM p)
UNION ALL
SELECT id, order_id, 'no_region' FROM fact_order_detail f
WHERE f.region_id IS NULL OR f.region_id NOT IN (SELECT id FROM r)
UNION ALL
SELECT id, order_id, 'no_order' FROM fact_order_detail f
WHERE NOT EXISTS (SELECT 1 FROM fact_order_info o WHERE o.order_id = f.order_id)"""

DUPLICATE_ORDER_LINES_SQL = """
WITH c AS (SELECT id, count(*) AS copies FROM fact_order_detail GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM fact_order_detail) GROUP BY id)
SELECT c.id, c.copies, v.versions = 1 AS identical FROM c JOIN v ON c.id = v.id"""

MISSED_SKU_UPDATES_SQL = """
WITH c AS (SELECT o.* FROM ods_sku_info o
           JOIN (SELECT id, max(etl_date) AS etl_date FROM ods_sku_info GROUP BY id) n
             ON o.id = n.id AND o.etl_date = n.etl_date)
SELECT s.id, s.operate_time, s.price AS source_price, c.price AS ods_price
FROM sku_info s JOIN c ON s.id = c.id
WHERE s.operate_time IS NOT NULL AND s.operate_time > coalesce(c.operate_time, c.create_time)"""

LATE_ROWS_MISSED_SQL = """
WITH m AS (SELECT max(coalesce(operate_time, create_time)) AS mark FROM ods_user_info)
SELECT u.id, coalesce(u.operate_time, u.create_time) AS change_time,
       EXISTS (SELECT 1 FROM ods_user_info o WHERE o.id = u.id) AS in_ods
FROM user_info u, m
WHERE coalesce(u.operate_time, u.create_time) <= m.mark
  AND NOT EXISTS (SELECT 1 FROM ods_user_info o WHERE o.id = u.id
                  AND coalesce(o.operate_time, o.create_time) = coalesce(u.operate_time, u.create_time))"""

SOURCE_ODS_RECONCILIATION_SQL = """
WITH s AS (SELECT id, coalesce(operate_time, create_time) AS source_time FROM user_info),
o AS (SELECT id, max(coalesce(operate_time, create_time)) AS ods_time FROM ods_user_info GROUP BY id)
SELECT coalesce(s.id, o.id) AS id, s.source_time, o.ods_time,
       CASE WHEN o.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'ods_only'
            WHEN s.source_time > o.ods_time THEN 'source_newer'
            WHEN s.source_time < o.ods_time THEN 'ods_newer' ELSE 'same' END AS status
FROM s FULL OUTER JOIN o ON s.id = o.id"""

ODS_KEY_VERSIONS_SQL = """
WITH g AS (SELECT id, count(*) AS versions, min(etl_date) AS first_etl_date,
                  max(etl_date) AS last_etl_date
           FROM ods_user_info GROUP BY id)
SELECT g.id, g.versions, g.first_etl_date, g.last_etl_date, o.operate_time AS last_operate_time
FROM g JOIN (SELECT DISTINCT id, etl_date, operate_time FROM ods_user_info) o
  ON o.id = g.id AND o.etl_date = g.last_etl_date"""

_DIFF_COLS = ["login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
              "gender", "create_time", "operate_time"]
DIM_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT * FROM dim_user_info WHERE etl_date = '20201226'),
b AS (SELECT * FROM dim_user_info WHERE etl_date = '20201227')
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _DIFF_COLS)}"""
