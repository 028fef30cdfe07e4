"""The user history: every version of a user with the days between which it was current.

The table is partitioned by ``valid_to``. Versions that ended on a day never change again; the
current ones lie together in the partition without a value. A night therefore writes the
versions that it ends and the current ones, whatever the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators.aggregates import change_time
from emporia.operators.partitions import partition
from emporia.operators.windows import latest_per_key
from emporia.session import fresh_dir, materialize
from emporia.sources.schemas import DDL, columns_of
from emporia.sources.sinks import replace_partition, write_table
from emporia.sources.tables import TableSpec, read_export, read_table

SOURCE_COLUMNS = [c for c in columns_of("ods_user_info") if c != "etl_date"]
HISTORY_DDL = DDL["ods_user_info"].replace("etl_date STRING", "valid_from STRING, valid_to STRING")
# The folder name that Spark gives to partitions without a value.
STILL_CURRENT = "__HIVE_DEFAULT_PARTITION__"


def _versions(ods: DataFrame) -> DataFrame:
    """One row per user and load day, its change time in ``operate_time``."""
    dated = ods.select(*SOURCE_COLUMNS, F.col("etl_date").alias("valid_from")).withColumn(
        "operate_time", change_time(("operate_time", "create_time")))
    return latest_per_key(dated, ["id", "valid_from"], [F.col("operate_time").desc_nulls_last()])


def user_history(ods: DataFrame) -> DataFrame:
    """Every version that became current, from all load days at once.

    A version is current from its load day until the user's next one. A row that arrives after
    a row with a later change time is outdated and never becomes current.
    """
    by_load = Window.partitionBy("id").orderBy("valid_from")
    newest_before = F.max("operate_time").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    rows = _versions(ods.repartition("id")).withColumn("_before", newest_before)
    return (rows.where("_before is null or operate_time >= _before").drop("_before")
                .withColumn("valid_to", F.lead("valid_from").over(by_load)))


def history_table(path: str) -> TableSpec:
    return TableSpec(path, ("id", "valid_from"), (), ("valid_to",), HISTORY_DDL)


def rebuild_user_history(ods: DataFrame, spec: TableSpec) -> None:
    """Write the whole history; what the table held before is replaced."""
    write_table(user_history(ods).hint("rebalance", F.col("valid_to")), spec.path, partition_by=spec.partition_by)


def extend_user_history(spark: SparkSession, ods: DataFrame, spec: TableSpec, etl_date: str) -> None:
    """Add the newest load day to the history, reading only that day and the current versions.

    A rerun first takes the day back: versions that it ended are current again. Ended versions
    are written before the current ones, so a run that stops in between can be repeated too.
    """
    stored = read_table(spark, spec)
    before = stored.where(F.col("valid_from") < etl_date).where(F.col("valid_to").isNull() | (F.col("valid_to") == etl_date))
    before = before.drop("valid_to").dropDuplicates(["id"])
    known = before.select("id", F.col("operate_time").alias("_before"))
    arrived = _versions(partition(ods, etl_date)).join(known, "id", "left").where("_before is null or operate_time >= _before")
    ended = arrived.select("id", F.lit(etl_date).alias("valid_to"))
    after = materialize(before.join(ended, "id", "left").unionByName(arrived.drop("_before"), allowMissingColumns=True))
    replace_partition(after.where("valid_to is not null"), spec, etl_date)
    replace_partition(after.where("valid_to is null"), spec, STILL_CURRENT)


def dim_user_history_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the history up to the last load day but one, add the last as a nightly run does."""
    ods = read_export(spark, export_dir, "ods_user_info")
    spec = history_table(f"{fresh_dir(spark, 'user-history')}/dim_user_history")
    newest = ods.agg(F.max("etl_date")).first()[0]
    rebuild_user_history(ods.where(F.col("etl_date") < newest), spec)
    if newest:
        extend_user_history(spark, ods, spec, newest)
    return read_table(spark, spec)


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

DIM_USER_HISTORY_SQL = """
WITH dated AS (
  SELECT * REPLACE (coalesce(operate_time, create_time) AS operate_time) FROM ods_user_info),
became AS (
  SELECT * FROM dated d WHERE NOT EXISTS (
    SELECT 1 FROM dated e WHERE e.id = d.id AND e.etl_date < d.etl_date AND e.operate_time > d.operate_time))
SELECT * EXCLUDE (etl_date), etl_date AS valid_from,
       lead(etl_date) OVER (PARTITION BY id ORDER BY etl_date) AS valid_to
FROM became"""
