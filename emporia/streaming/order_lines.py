"""Running order-line summaries fed by the fact table as a stream.

Both streams aggregate in Spark's state store without a watermark, so every line
counts however late it arrives; the number of groups (months x provinces x regions,
or SKUs of one year) bounds the state. In update mode each micro-batch emits the new
running totals of the groups it touched into a folder of its own, and readers take each
group's latest totals, so replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.dates import in_year
from emporia.plans.consumption import current_provinces, current_regions
from emporia.plans.products import product_totals, stack_top_products
from emporia.session import fresh_dir
from emporia.sources.schemas import DDL
from emporia.sources.tables import read_export
from emporia.streaming.batches import newest_rows, write_batch

MONTH_TOTALS_DDL = ("year INT, month INT, province_id INT, province_name STRING, region_id INT, "
                    "region_name STRING, amount DECIMAL(26,2), total_count BIGINT")
SKU_TOTALS_DDL = "sku_id BIGINT, sku_name STRING, quantity BIGINT, revenue DECIMAL(26,2)"
MONTH_KEYS = ("year", "month", "province_id", "region_id")
SKU_KEYS = ("sku_id", "sku_name")


def _line_stream(spark: SparkSession, fact_path: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(DDL["fact_order_detail"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(fact_path))


def _run(stream: DataFrame, table_path: str, checkpoint: str,
         state_partitions: int | None = None) -> None:
    """Run an update-mode aggregation until drained, one folder per batch.

    A stateful stream keeps the shuffle partition count it first started with, so it
    is set for the start only: by default the smaller of the session's setting and the
    cluster's cores, since the state holds one row per group.
    """
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    parts = state_partitions or min(int(before), spark.sparkContext.defaultParallelism)
    spark.conf.set(key, str(parts))
    try:
        query = (stream.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: write_batch(df, table_path, batch_id))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()


def stream_province_month_totals(spark: SparkSession, fact_path: str, province: DataFrame,
                                 region: DataFrame, table_path: str, checkpoint: str,
                                 files_per_batch: int = 4, state_partitions: int | None = None) -> None:
    """Stream order lines into running monthly province totals (until drained)."""
    lines = (_line_stream(spark, fact_path, files_per_batch)
             .join(current_provinces(province), "province_id")
             .join(current_regions(region), "region_id"))
    totals = (lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                            "province_id", "province_name", "region_id", "region_name")
                   .agg(F.sum("final_total_amount").cast("decimal(26,2)").alias("amount"),
                        F.count("order_id").alias("total_count")))
    _run(totals, table_path, checkpoint, state_partitions)


def stream_sku_totals(spark: SparkSession, fact_path: str, table_path: str, checkpoint: str,
                      year: int = 2020, files_per_batch: int = 4,
                      state_partitions: int | None = None) -> None:
    """Stream one year's order lines into running per-SKU totals (until drained)."""
    lines = in_year(_line_stream(spark, fact_path, files_per_batch), "order_date", year)
    totals = (product_totals(lines)
              .withColumn("quantity", F.col("quantity").cast("bigint"))
              .withColumn("revenue", F.col("revenue").cast("decimal(26,2)")))
    _run(totals, table_path, checkpoint, state_partitions)


def exported_lines(export_dir: str) -> str:
    """The exported order lines as a pattern: a stream reads a single file only by one."""
    return f"{export_dir}/fact_order_detail.parque[t]"


def stream_province_month_consumption_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Running monthly province totals fed by the order lines as a stream."""
    root = fresh_dir(spark, "stream-consumption")
    table = f"{root}/province_month_totals"
    stream_province_month_totals(spark, exported_lines(export_dir),
                                 read_export(spark, export_dir, "dim_province"),
                                 read_export(spark, export_dir, "dim_region"), table,
                                 f"{root}/_checkpoint")
    totals = newest_rows(spark, table, MONTH_TOTALS_DDL, MONTH_KEYS)
    return totals.select("year", "month", "province_id", "province_name", "region_id", "region_name",
                         F.col("amount").cast("double").alias("total_amount"), "total_count")


def stream_top_products_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The year's ten best SKUs kept by a stream over the order lines."""
    root = fresh_dir(spark, "stream-top")
    table = f"{root}/sku_totals"
    stream_sku_totals(spark, exported_lines(export_dir), table, f"{root}/_checkpoint")
    totals = newest_rows(spark, table, SKU_TOTALS_DDL, SKU_KEYS)
    return stack_top_products(totals)


STREAM_PROVINCE_MONTH_CONSUMPTION_SQL = """
WITH p AS (SELECT id, province_name FROM dim_province
           WHERE etl_date = (SELECT max(etl_date) FROM dim_province)),
r AS (SELECT id, region_name FROM dim_region
      WHERE etl_date = (SELECT max(etl_date) FROM dim_region))
SELECT CAST(year(f.order_date) AS INT) AS year, CAST(month(f.order_date) AS INT) AS month,
       f.province_id, p.province_name, f.region_id, r.region_name,
       CAST(SUM(f.final_total_amount) AS DOUBLE) AS total_amount, COUNT(f.order_id) AS total_count
FROM fact_order_detail f JOIN p ON f.province_id = p.id JOIN r ON f.region_id = r.id
GROUP BY 1, 2, 3, 4, 5, 6"""
