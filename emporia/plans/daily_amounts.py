"""Typical and high line amounts of each region over the last loads, kept up night by night.

Each load day has one row per region with the number of its amounts and a quantile sketch of
them. Sketches merge, so a window over many days is put together from their rows, and a
nightly run reads the new day's lines alone. A sketch of size ``SKETCH`` estimates a quantile
by one of the values seen, at a rank within about 0.3% of all values; up to that many values
it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators.joins import with_dimension
from emporia.operators.partitions import partition
from emporia.session import fresh_dir
from emporia.sources.sinks import replace_partition, write_table
from emporia.sources.tables import TableSpec, read_export, read_table

SKETCH = 1000
DAILY_DDL = "region_id INT, amounts BIGINT, sketch BINARY, etl_date STRING"


def daily_amounts(lines: DataFrame) -> DataFrame:
    """``region_id, amounts, sketch, etl_date``: one row per load day and region that has lines.

    Lines without a region form a row too, so every load day is in the table.
    """
    amount = F.col("final_total_amount").cast("double")
    return (lines.groupBy("region_id", "etl_date").agg(F.count(amount).alias("amounts"), F.kll_sketch_agg_double(amount, F.lit(SKETCH)).alias("sketch"))
                 .select("region_id", "amounts", "sketch", "etl_date"))


def load_daily_amounts(lines: DataFrame, spec: TableSpec, etl_date: str) -> None:
    """Summarise one load day's lines; loading the day again replaces its summary."""
    replace_partition(daily_amounts(partition(lines, etl_date)), spec, etl_date)


def recent_amounts(daily: DataFrame, region: DataFrame, days: int = 30) -> DataFrame:
    """Per load day and current region: number, median and 90th percentile of the amounts of the last ``days`` loads.

    Days count by load, not by calendar. A region has a row while its window has an amount.
    """
    loads = daily.select("etl_date").distinct().withColumn("load", F.row_number().over(Window.orderBy("etl_date")))  # one row a day
    reached = F.explode(F.sequence("load", F.col("load") + days - 1)).alias("load")
    windows = (daily.where("amounts > 0").join(loads, "etl_date").select("region_id", "amounts", "sketch", reached)
                    .join(loads, "load").groupBy("etl_date", "region_id")
                    .agg(F.sum("amounts").alias("amounts"), F.kll_merge_agg_double("sketch").alias("sketch")))
    return (with_dimension(windows, region, "region_id", ["region_name"])
            .select("etl_date", "region_id", "region_name", "amounts",
                    F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
                    F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90")))


def region_amounts_nightly_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Summarise the past loads at once and the newest as a nightly run does, then report all days."""
    lines = read_export(spark, export_dir, "fact_order_detail")
    spec = TableSpec(f"{fresh_dir(spark, 'daily-amounts')}/region_amounts", schema=DAILY_DDL)
    newest = lines.agg(F.max("etl_date")).first()[0]
    write_table(daily_amounts(lines.where(F.col("etl_date") < newest)).hint("rebalance", F.col("etl_date")), spec.path, partition_by=["etl_date"])
    if newest:
        load_daily_amounts(lines, spec, newest)
    return recent_amounts(read_table(spark, spec), read_export(spark, export_dir, "dim_region"))
