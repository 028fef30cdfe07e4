"""Buyers followed over time: months after their first order, and runs of days with growing spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.sources.tables import read_export


def buyer_month_retention(orders: DataFrame) -> DataFrame:
    """Per month of first orders and later month: how many of its buyers ordered, and their share.

    Each buyer's months are gathered as one small set, combined before the shuffle; everything
    after that works on counts. Orders without a buyer or a time are left out.
    """
    month = 12 * F.year("create_time") + F.month("create_time") - 1
    active = (orders.where("user_id is not null and create_time is not null").groupBy("user_id")
                    .agg(F.collect_set(month).alias("months"))
                    .select(F.array_min("months").alias("first"), F.explode("months").alias("active")))
    counts = active.groupBy("first", (F.col("active") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("buyers"))
    # Every buyer ordered in the first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    return counts.select(F.floor(F.col("first") / 12).cast("int").alias("year"), (F.col("first") % 12 + 1).cast("int").alias("month"),
                         F.col("months_later").cast("int").alias("months_later"), "buyers", (F.col("buyers") / everyone).alias("share"))


def growing_spend_streaks(orders: DataFrame) -> DataFrame:
    """Each buyer's longest runs of two or more consecutive days that each spent more than the day before.

    A day's spend is the sum of its orders' amounts; a day without any amount ends a run.
    """
    spent = (orders.where("user_id is not null and total_amount is not null and create_time is not null")
                   .groupBy("user_id", F.to_date("create_time").alias("day")).agg(F.sum("total_amount").alias("spend")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    goes_on = (F.date_add(F.lag("day").over(by_day), 1) == F.col("day")) & (F.lag("spend").over(by_day) < F.col("spend"))
    runs = spent.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("begins").over(by_day))
    # Spend grows along a run, so its first day has the least and its last the most.
    return (runs.groupBy("user_id", "run").agg(
                F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
                F.min("spend").alias("first_spend"), F.max("spend").alias("last_spend"))
            .where("days > 1").drop("run"))


def growing_spend_streaks_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Runs of growing daily spend of the exported orders' buyers."""
    return growing_spend_streaks(read_export(spark, export_dir, "fact_order_info"))


def buyer_month_retention_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Retention of the exported orders' buyers by month."""
    return buyer_month_retention(read_export(spark, export_dir, "fact_order_info"))


BUYER_MONTH_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', create_time) AS m FROM fact_order_info WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(m) AS first FROM active GROUP BY user_id),
sizes AS (SELECT first, count(*) AS n FROM cohorts GROUP BY first)
SELECT CAST(year(first) AS INT) AS year, CAST(month(first) AS INT) AS month,
       CAST(date_diff('month', first, m) AS INT) AS months_later, count(*) AS buyers, count(*) / any_value(n) AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (first) GROUP BY first, m"""

GROWING_SPEND_STREAKS_SQL = """
WITH spent AS (
  SELECT user_id, CAST(create_time AS DATE) AS day, sum(total_amount) AS spend FROM fact_order_info
  WHERE user_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT a.*, b.user_id IS NULL AS begins FROM spent a
  LEFT JOIN spent b ON a.user_id = b.user_id AND b.day + 1 = a.day AND b.spend < a.spend),
runs AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY day) AS run FROM steps)
SELECT user_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days,
       arg_min(spend, day) AS first_spend, arg_max(spend, day) AS last_spend
FROM runs GROUP BY user_id, run HAVING count(*) > 1"""
