"""Forecast next month's units of every SKU by exponential smoothing of its monthly sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources.tables import read_export

WEIGHTS = tuple(i / 10 for i in range(1, 10))


def _smoothed(series: Column, weight: float) -> Column:
    """The mean error of forecasting each month from those before it, and the last level.

    Rounded errors and weights come first, so that the least of several results is the best one.
    """
    start = F.struct(series[0].alias("level"), F.lit(0.0).alias("missed"))
    end = F.aggregate(F.slice(series, 2, F.size(series)), start, lambda was, units: F.struct(
        (F.lit(weight) * units + F.lit(1 - weight) * was["level"]).alias("level"),
        (was["missed"] + F.abs(units - was["level"])).alias("missed")),
        lambda last: F.struct((last["missed"] / (F.size(series) - 1)).alias("error"), last["level"].alias("level")))
    return F.transform(F.array(end), lambda e: F.struct(
        F.round(e["error"], 6).alias("rounded"), F.lit(weight).alias("weight"), e["error"].alias("error"), e["level"].alias("level")))[0]


def sku_demand_forecast(lines: DataFrame) -> DataFrame:
    """Per SKU: months of sales, the smoothing weight with the least error so far, and the forecast.

    Lines loaded twice count once. A SKU's series runs from its first month with a line to the
    table's last one, with 0 for months without any. A single month is its own forecast and has
    no weight or error. Lines without a SKU or a date are left out. Each SKU's months are summed
    before they meet in one row, so a popular SKU is no larger there than any other.
    """
    month = (12 * F.year("order_date") + F.month("order_date")).alias("month")
    once = lines.where("order_date is not null").select("id", "sku_id", "sku_num", month).distinct()
    last = once.agg(F.max("month")).scalar()
    units = (once.where("sku_id is not null").groupBy("sku_id", "month")
                 .agg(F.coalesce(F.sum("sku_num"), F.lit(0)).cast("double").alias("units")))
    sold = units.groupBy("sku_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold")).withColumn("last", last)
    series = sold.select("sku_id", F.transform(
        F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0))).alias("series"))
    best = F.when(F.size("series") > 1, F.array_min(F.array(*[_smoothed(F.col("series"), w) for w in WEIGHTS])))
    return (series.withColumn("best", best)
                  .select("sku_id", F.size("series").alias("months"), F.col("best.weight").alias("weight"),
                          F.col("best.error").alias("mean_error"), F.coalesce("best.level", F.col("series")[0]).alias("forecast")))


def sku_demand_forecast_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Next month's demand by the exported order lines."""
    return sku_demand_forecast(read_export(spark, export_dir, "fact_order_detail"))


SKU_DEMAND_FORECAST_SQL = """
WITH RECURSIVE once AS (
  SELECT DISTINCT id, sku_id, sku_num, 12 * year(order_date) + month(order_date) AS m FROM fact_order_detail WHERE order_date IS NOT NULL),
units AS (SELECT sku_id, m, CAST(coalesce(sum(sku_num), 0) AS DOUBLE) AS y FROM once WHERE sku_id IS NOT NULL GROUP BY sku_id, m),
firsts AS (SELECT sku_id, min(m) AS first, (SELECT max(m) FROM once) AS last FROM units GROUP BY sku_id),
months AS (SELECT sku_id, first, last, unnest(range(first, last + 1)) AS m FROM firsts),
series AS (SELECT sku_id, first, last, m, coalesce(y, 0) AS y FROM months LEFT JOIN units USING (sku_id, m)),
levels AS (
  SELECT sku_id, last, m, w / 10.0::DOUBLE AS a, y AS s, 0::DOUBLE AS missed FROM series, range(1, 10) r(w) WHERE m = first
  UNION ALL
  SELECT l.sku_id, l.last, n.m, a, a * n.y + (1 - a) * s, missed + abs(n.y - s)
  FROM levels l JOIN series n ON l.sku_id = n.sku_id AND n.m = l.m + 1),
ends AS (SELECT l.*, CAST(l.last - f.first + 1 AS INT) AS n FROM levels l JOIN firsts f USING (sku_id) WHERE l.m = l.last)
SELECT sku_id, n AS months, CASE WHEN n > 1 THEN a END AS weight, CASE WHEN n > 1 THEN missed / (n - 1) END AS mean_error, s AS forecast
FROM ends QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY CASE WHEN n > 1 THEN round(missed / (n - 1), 6) END, a) = 1"""
