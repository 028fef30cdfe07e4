"""Order-line consumption summaries per province, region and period.

Lines join the current snapshot of each dimension on their own ``province_id`` and
``region_id``; lines with NULL or unknown ids drop out. The fact is aggregated on ids
first (combining map-side), and only the per-group totals meet the dimensions, so the
dimension lookups run once per group rather than once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.keys import stable_uuid, with_uuid
from emporia.operators.aggregates import totals
from emporia.operators.joins import current_dimension, with_dimension
from emporia.operators.windows import rank_within, top_n
from emporia.session import fresh_dir
from emporia.sources.sinks import replace_partition, upsert, write_partitions, write_table
from emporia.sources.tables import TableSpec, read_export, read_table
from emporia.sources.warehouse import Warehouse

SUMMARY_TABLE = "province_consumption_day_aggr"
SUMMARY_COLUMNS = ["province_id", "province_name", "region_id", "region_name", "total_amount",
                   "total_count", "sequence", "year", "month", "uuid"]
SUMMARY_KEYS = ["year", "month", "province_id", "region_id"]


def current_provinces(province: DataFrame) -> DataFrame:
    """The current province snapshot as (province_id, province_name)."""
    return current_dimension(province, "province_id", ["province_name"])


def current_regions(region: DataFrame) -> DataFrame:
    """The current region snapshot as (region_id, region_name)."""
    return current_dimension(region, "region_id", ["region_name"])


def _period_totals(fact: DataFrame, period: list[Column], keys: list[str]) -> DataFrame:
    return totals(fact, [*period, *keys]).withColumnRenamed("amount", "_amount")


def _amount_order(*ids: str) -> list[Column]:
    return [F.col("_amount").desc_nulls_last()] + [F.col(i).asc() for i in ids]


def province_month_totals(fact: DataFrame, province: DataFrame, region: DataFrame) -> DataFrame:
    """Monthly totals per province and region, keeping the exact decimal ``_amount``."""
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    groups = _period_totals(fact, month, ["province_id", "region_id"])
    groups = (with_dimension(groups, province, "province_id", ["province_name"])
              .transform(with_dimension, region, "region_id", ["region_name"]))
    ranked = rank_within(groups, ["year", "month"], _amount_order("province_id", "region_id"))
    return ranked.withColumn("total_amount", F.col("_amount").cast("double"))


def province_month_consumption(fact: DataFrame, province: DataFrame, region: DataFrame,
                               random_keys: bool = False) -> DataFrame:
    """The monthly province summary with each group's revenue rank within its month.

    ``uuid`` is derived from (year, month, province_id, region_id), so a rerun
    reproduces it; ``random_keys=True`` gives a fresh random UUID per row instead.
    """
    totals = province_month_totals(fact, province, region)
    return with_uuid(totals, None if random_keys else SUMMARY_KEYS).select(*SUMMARY_COLUMNS)


LOAD_TOTALS_TABLE = "province_month_load_totals"
LOAD_TOTALS_DDL = ("year INT, month INT, province_id INT, region_id INT, "
                   "amount DECIMAL(26,2), total_count BIGINT, etl_date STRING")


def load_day_totals(fact: DataFrame, etl_date: str | None = None) -> DataFrame:
    """Monthly totals per province and region of the lines loaded on each day.

    With ``etl_date`` only that load day's lines are read (a partition or row-group
    filter). Sums and counts add up across load days, so the monthly summary can be
    rebuilt from these small totals instead of from every order line.
    """
    lines = fact if etl_date is None else fact.filter(F.col("etl_date") == F.lit(etl_date))
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    return (totals(lines, [*month, "province_id", "region_id", "etl_date"])
            .where(F.col("province_id").isNotNull() & F.col("region_id").isNotNull())
            .withColumn("amount", F.col("amount").cast("decimal(26,2)"))
            .select(*[c.split()[0] for c in LOAD_TOTALS_DDL.split(", ")]))


def summary_from_load_totals(load_totals: DataFrame, province: DataFrame, region: DataFrame) -> DataFrame:
    """The monthly province summary from per-load-day totals (the same rows as from lines)."""
    groups = (load_totals.groupBy("year", "month", "province_id", "region_id")
                         .agg(F.sum("amount").alias("_amount"),
                              F.sum("total_count").alias("total_count")))
    groups = (with_dimension(groups, province, "province_id", ["province_name"])
              .transform(with_dimension, region, "region_id", ["region_name"]))
    ranked = rank_within(groups, ["year", "month"], _amount_order("province_id", "region_id"))
    return with_uuid(ranked.withColumn("total_amount", F.col("_amount").cast("double")),
                     SUMMARY_KEYS).select(*SUMMARY_COLUMNS)


def refresh_summary(wh: Warehouse, fact: DataFrame, province: DataFrame, region: DataFrame,
                    etl_date: str) -> DataFrame:
    """Fold the load days not stored yet into the summary table; return its rows.

    Each load day's totals are a partition of their own. ``etl_date`` is replaced even if it
    is stored or has no lines any more. Every other day of ``fact`` that is missing, after
    skipped nights or a stopped first build, is added, so the summary always covers all lines.
    """
    spec = TableSpec(wh.path(LOAD_TOTALS_TABLE), ("year", "month", "province_id", "region_id"),
                     (), ("etl_date",), LOAD_TOTALS_DDL)
    stored = read_table(wh.spark, spec).select("etl_date").distinct()
    days = fact.select("etl_date").distinct().join(stored, "etl_date", "left_anti")
    missing = [r.etl_date for r in days.where(F.col("etl_date") != etl_date).collect()]  # a list of days
    if missing:
        totals_by_day = load_day_totals(fact.where(F.col("etl_date").isin(missing)))
        write_partitions(totals_by_day.repartition("etl_date"), spec.path, ["etl_date"])
    replace_partition(load_day_totals(fact, etl_date).coalesce(1), spec, etl_date)
    summary = summary_from_load_totals(read_table(wh.spark, spec), province, region)
    return write_summary(wh.spark, summary, wh.path(SUMMARY_TABLE))


def province_day_consumption(fact: DataFrame, province: DataFrame, region: DataFrame) -> DataFrame:
    """Daily totals per province and region, ranked within the day."""
    day = [F.to_date("order_date").alias("order_day")]
    groups = _period_totals(fact, day, ["province_id", "region_id"])
    groups = (groups.join(current_provinces(province), "province_id")
                    .join(current_regions(region), "region_id"))
    ranked = rank_within(groups, ["order_day"], _amount_order("province_id", "region_id"))
    return ranked.select("order_day", "province_id", "province_name", "region_id", "region_name",
                         F.col("_amount").cast("double").alias("total_amount"), "total_count",
                         "sequence")


def region_month_consumption(fact: DataFrame, region: DataFrame) -> DataFrame:
    """Monthly totals per region (the line's province ignored), ranked within the month."""
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    groups = _period_totals(fact, month, ["region_id"]).join(current_regions(region), "region_id")
    ranked = rank_within(groups, ["year", "month"], _amount_order("region_id"))
    return ranked.select("year", "month", "region_id", "region_name",
                         F.col("_amount").cast("double").alias("total_amount"), "total_count",
                         "sequence")


def province_month_top3(summary: DataFrame) -> DataFrame:
    """The three best-ranked groups of every month."""
    return summary.filter(F.col("sequence") <= 3)


def province_month_report(fact: DataFrame, province: DataFrame, region: DataFrame,
                          n: int = 5) -> DataFrame:
    """The first n summary rows by count, exact amount and province, amounts truncated."""
    rows = province_month_totals(fact, province, region).withColumn("uuid", stable_uuid(SUMMARY_KEYS))
    order = [F.col("total_count").desc(), F.col("_amount").desc_nulls_last(),
             F.col("province_id").desc(), F.col("year"), F.col("month"), F.col("region_id")]
    head = top_n(rows, order, n, "_pos")
    return head.orderBy("_pos").select(
        F.col("uuid").alias("id"), "province_name", "region_name",
        F.col("_amount").cast("bigint").alias("total_amount"), "total_count", "sequence",
        "year", "month")


# ---- jobs over an export folder -------------------------------------------------------

def _inputs(spark: SparkSession, export_dir: str):
    return (read_export(spark, export_dir, "fact_order_detail"),
            read_export(spark, export_dir, "dim_province"),
            read_export(spark, export_dir, "dim_region"))


def write_summary(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Replace the summary table (partitioned by year) and read it back."""
    write_table(summary, path, "overwrite", ["year"])
    return Warehouse(spark, path.rsplit("/", 1)[0]).read(SUMMARY_TABLE).select(*SUMMARY_COLUMNS)


def province_month_consumption_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the monthly province summary table and return its rows."""
    wh = Warehouse(spark, fresh_dir(spark, "summary"))
    summary = province_month_consumption(*_inputs(spark, export_dir))
    return write_summary(spark, summary, wh.path(SUMMARY_TABLE))


def province_month_random_key_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Append the summary under random row keys, as a keyless append job does."""
    wh = Warehouse(spark, fresh_dir(spark, "summary-random"))
    summary = province_month_consumption(*_inputs(spark, export_dir), random_keys=True)
    write_table(summary, wh.path(SUMMARY_TABLE), "append", ["year"])
    return wh.read(SUMMARY_TABLE).select(*SUMMARY_COLUMNS)


def province_month_consumption_upsert_job(spark: SparkSession, export_dir: str,
                                          first_cut: str = "20201229") -> DataFrame:
    """Refresh the summary incrementally: upsert on ``uuid``, the larger count winning.

    A first run covers the lines loaded up to ``first_cut``; the second covers all
    lines and upserts into the stored table, touching only the years it carries.
    """
    wh = Warehouse(spark, fresh_dir(spark, "summary-upsert"))
    fact, province, region = _inputs(spark, export_dir)
    spec = wh.spec(SUMMARY_TABLE)
    early = province_month_consumption(fact.filter(F.col("etl_date") <= first_cut), province, region)
    upsert(spark, early, spec, merge=True, keep_newer=True)
    upsert(spark, province_month_consumption(fact, province, region), spec, merge=True,
           keep_newer=True)
    return wh.read(SUMMARY_TABLE).select(*SUMMARY_COLUMNS)


def province_month_consumption_by_load_day_job(spark: SparkSession, export_dir: str,
                                               first_cut: str = "20201229",
                                               etl_date: str = "20201230") -> DataFrame:
    """Build load-day totals up to ``first_cut``, fold in ``etl_date``, return the summary.

    The first build stands for the nights before; the refresh reads only the lines
    loaded on ``etl_date``. The result equals the summary rebuilt from all those lines.
    """
    wh = Warehouse(spark, fresh_dir(spark, "summary-by-load-day"))
    fact, province, region = _inputs(spark, export_dir)
    refresh_summary(wh, fact.filter(F.col("etl_date") <= first_cut), province, region, first_cut)
    upto = fact.filter(F.col("etl_date") <= etl_date)
    return refresh_summary(wh, upto, province, region, etl_date)


def province_month_top3_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The three best-ranked province groups of each month."""
    return province_month_top3(province_month_consumption(*_inputs(spark, export_dir)))


def province_month_report_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The first five summary rows by count, amount and province."""
    return province_month_report(*_inputs(spark, export_dir))


def province_day_consumption_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Daily totals per province and region, ranked within the day."""
    return province_day_consumption(*_inputs(spark, export_dir))


def region_month_consumption_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Monthly totals per region, ranked within the month."""
    fact = read_export(spark, export_dir, "fact_order_detail")
    return region_month_consumption(fact, read_export(spark, export_dir, "dim_region"))


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

_CURRENT_DIMS = """
p AS (SELECT id, province_name FROM dim_province
      WHERE etl_date = (SELECT max(etl_date) FROM dim_province)),
r AS (SELECT id, region_name FROM dim_region
      WHERE etl_date = (SELECT max(etl_date) FROM dim_region))"""

_UUID_SQL = """concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4),
                         substr(h, 17, 4), substr(h, 21, 12))"""

PROVINCE_MONTH_TOTALS_SQL = f"""
WITH {_CURRENT_DIMS},
g AS (
  SELECT CAST(year(f.order_date) AS INT) AS year, CAST(month(f.order_date) AS INT) AS month,
         f.province_id, p.province_name, f.region_id, r.region_name,
         SUM(f.final_total_amount) AS amount, COUNT(f.order_id) AS total_count
  FROM fact_order_detail f
  JOIN p ON f.province_id = p.id
  JOIN r ON f.region_id = r.id
  GROUP BY 1, 2, 3, 4, 5, 6),
s AS (
  SELECT province_id, province_name, region_id, region_name,
         CAST(amount AS DOUBLE) AS total_amount, total_count,
         CAST(row_number() OVER (PARTITION BY year, month
              ORDER BY amount DESC NULLS LAST, province_id, region_id) AS INT) AS sequence,
         year, month, amount,
         md5(concat_ws('|', year, month, province_id, region_id)) AS h
  FROM g)"""

PROVINCE_MONTH_CONSUMPTION_SQL = PROVINCE_MONTH_TOTALS_SQL + f"""
SELECT province_id, province_name, region_id, region_name, total_amount, total_count, sequence,
       year, month, {_UUID_SQL} AS uuid
FROM s"""

# The summary over the lines loaded up to 2020-12-30.
PROVINCE_MONTH_CONSUMPTION_BY_LOAD_DAY_SQL = PROVINCE_MONTH_CONSUMPTION_SQL.replace(
    "  GROUP BY 1, 2, 3, 4, 5, 6)", "  WHERE f.etl_date <= '20201230'\n  GROUP BY 1, 2, 3, 4, 5, 6)", 1)

PROVINCE_MONTH_TOP3_SQL = PROVINCE_MONTH_CONSUMPTION_SQL.replace(
    "\nFROM s", "\nFROM s WHERE sequence <= 3")

PROVINCE_MONTH_REPORT_SQL = PROVINCE_MONTH_TOTALS_SQL + f"""
SELECT {_UUID_SQL} AS id, province_name, region_name, CAST(trunc(amount) AS BIGINT) AS total_amount,
       total_count, sequence, year, month
FROM s
ORDER BY total_count DESC, amount DESC NULLS LAST, province_id DESC, year, month, region_id
LIMIT 5"""

PROVINCE_DAY_CONSUMPTION_SQL = f"""
WITH {_CURRENT_DIMS},
g AS (
  SELECT CAST(f.order_date AS DATE) AS order_day, f.province_id, p.province_name,
         f.region_id, r.region_name,
         SUM(f.final_total_amount) AS amount, COUNT(f.order_id) AS total_count
  FROM fact_order_detail f
  JOIN p ON f.province_id = p.id
  JOIN r ON f.region_id = r.id
  GROUP BY 1, 2, 3, 4, 5)
SELECT order_day, province_id, province_name, region_id, region_name,
       CAST(amount AS DOUBLE) AS total_amount, total_count,
       CAST(row_number() OVER (PARTITION BY order_day
            ORDER BY amount DESC NULLS LAST, province_id, region_id) AS INT) AS sequence
FROM g"""

REGION_MONTH_CONSUMPTION_SQL = """
WITH r AS (SELECT id, region_name FROM dim_region
           WHERE etl_date = (SELECT max(etl_date) FROM dim_region)),
g AS (
  SELECT CAST(year(f.order_date) AS INT) AS year, CAST(month(f.order_date) AS INT) AS month,
         f.region_id, r.region_name,
         SUM(f.final_total_amount) AS amount, COUNT(f.order_id) AS total_count
  FROM fact_order_detail f JOIN r ON f.region_id = r.id
  GROUP BY 1, 2, 3, 4)
SELECT year, month, region_id, region_name, CAST(amount AS DOUBLE) AS total_amount, total_count,
       CAST(row_number() OVER (PARTITION BY year, month
            ORDER BY amount DESC NULLS LAST, region_id) AS INT) AS sequence
FROM g"""
