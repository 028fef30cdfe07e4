"""The wide order-line table: each usable line once, with the names that reports need.

Every line is classified once. One write puts the usable lines into the table's folder and
the others, with what they lack, into the quarantine folder beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.joins import current_dimension
from emporia.session import fresh_dir
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_export

WIDE_COLUMNS = ["id", "order_id", "user_id", "order_status", "sku_id", "sku_name", "sku_num", "final_total_amount", "province_id",
                "province_name", "region_id", "region_name", "order_date"]
# Lines that one task holds while it removes copies and finds buyers.
LINES_PER_TASK = 500_000
TABLE, QUARANTINE = "state=usable", "state=quarantined"


def classified_lines(lines: DataFrame, orders: DataFrame, sku: DataFrame, province: DataFrame, region: DataFrame) -> DataFrame:
    """Each line once with its buyer and current names, and in ``missing`` what it refers to in vain.

    Rows with the same id are copies of one line. They share their order, so they are dealt out by
    order once, for both removing copies and finding the buyer. The lines are counted first: more
    of them go to more tasks, not to larger ones. NULL refers to nothing.
    """
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))
    lines = lines.select("id", "order_id", "sku_id", "sku_num", "final_total_amount", "province_id", "region_id", "order_date")
    out = lines.repartition(tasks, "order_id").dropDuplicates(["order_id", "id"]).join(
        orders.select("order_id", "user_id", "order_status", F.lit(True).alias("_order")), "order_id", "left")
    for dimension, key, name in ((sku, "sku_id", "sku_name"), (province, "province_id", "province_name"), (region, "region_id", "region_name")):
        out = out.join(current_dimension(dimension, key, [name]).withColumn(f"_{key}", F.lit(True)), key, "left")
    missing = F.array_compact(F.array(*[F.when(F.col(flag).isNull(), F.lit(what)) for flag, what in (
        ("_order", "order"), ("_sku_id", "sku"), ("_province_id", "province"), ("_region_id", "region"))]))
    return out.select(*WIDE_COLUMNS, missing.alias("missing"))


def write_wide_lines(classified: DataFrame, path: str) -> None:
    """Replace both folders below ``path``: ``TABLE`` with the usable lines, ``QUARANTINE`` with the others."""
    state = F.when(F.size("missing") == 0, "usable").otherwise("quarantined")
    write_table(classified.withColumn("state", state), path, partition_by=["state"])


def read_wide_lines(spark: SparkSession, path: str) -> DataFrame:
    """The usable lines; none if there are none."""
    return spark.read.parquet(path).where("state = 'usable'").select(*WIDE_COLUMNS)


def order_line_wide_table_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the exported lines as a wide table and a quarantine folder; return the table."""
    tables = [read_export(spark, export_dir, t) for t in ("fact_order_detail", "fact_order_info", "dim_sku_info", "dim_province", "dim_region")]
    path = f"{fresh_dir(spark, 'wide-lines')}/order_lines"
    write_wide_lines(classified_lines(*tables), path)
    return read_wide_lines(spark, path)


ORDER_LINE_WIDE_TABLE_SQL = """
WITH lines AS (SELECT DISTINCT ON (id) * FROM fact_order_detail),
s AS (SELECT * FROM dim_sku_info WHERE etl_date = (SELECT max(etl_date) FROM dim_sku_info)),
p AS (SELECT * FROM dim_province WHERE etl_date = (SELECT max(etl_date) FROM dim_province)),
r AS (SELECT * FROM dim_region WHERE etl_date = (SELECT max(etl_date) FROM dim_region))
SELECT l.id, l.order_id, o.user_id, o.order_status, l.sku_id, s.sku_name, l.sku_num, l.final_total_amount,
       l.province_id, p.province_name, l.region_id, r.region_name, l.order_date
FROM lines l JOIN fact_order_info o ON l.order_id = o.order_id JOIN s ON l.sku_id = s.id
JOIN p ON l.province_id = p.id JOIN r ON l.region_id = r.id"""
