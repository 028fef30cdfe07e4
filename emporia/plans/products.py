"""Product and buyer metrics: top products, monthly SKU sales, buyer counts, summaries.

Global top-n lists use ``orderBy().limit()`` so that only n rows per partition move to
the final task; per-group top-n lists use a rank filter that Spark applies before the
shuffle as well. Both measures of the top-product list come from one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.dates import in_year
from emporia.operators.aggregates import exact_median
from emporia.operators.indexing import ordinal
from emporia.operators.joins import with_dimension
from emporia.operators.windows import top_n, top_n_within
from emporia.session import fresh_dir
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_export

TOP_COLUMNS = ["topquantityid", "topquantityname", "topquantity", "toppriceid", "toppricename",
               "topprice", "sequence"]


def product_totals(fact: DataFrame) -> DataFrame:
    """Lines with an order id and revenue per (sku_id, sku_name), names as stored."""
    return (fact.groupBy("sku_id", "sku_name")
                .agg(F.count("order_id").alias("quantity"),
                     F.sum("final_total_amount").alias("revenue")))


def stack_top_products(totals: DataFrame, n: int = 10) -> DataFrame:
    """The n best groups by quantity and by revenue, stacked, the other half NULL.

    Each group becomes two candidate rows, one per measure, ranked within its measure.
    The rank filter is applied per task before the shuffle, so only n rows per measure
    and task move, and the aggregate is computed once for both lists.
    """
    measures = F.explode(F.array(
        F.struct(F.lit("quantity").alias("kind"),
                 F.col("quantity").cast("decimal(26,2)").alias("measure")),
        F.struct(F.lit("revenue").alias("kind"),
                 F.col("revenue").cast("decimal(26,2)").alias("measure"))))
    candidates = totals.select("sku_id", "sku_name", measures.alias("m")).select(
        "sku_id", "sku_name", "m.kind", "m.measure")
    ranked = top_n_within(candidates, ["kind"],
                          [F.col("measure").desc_nulls_last(), F.col("sku_id").asc(),
                           F.col("sku_name").asc_nulls_first()], n, "sequence")
    is_quantity = F.col("kind") == "quantity"
    return ranked.select(
        F.when(is_quantity, F.col("sku_id")).alias("topquantityid"),
        F.when(is_quantity, F.col("sku_name")).alias("topquantityname"),
        F.when(is_quantity, F.col("measure").cast("bigint")).alias("topquantity"),
        F.when(~is_quantity, F.col("sku_id")).alias("toppriceid"),
        F.when(~is_quantity, F.col("sku_name")).alias("toppricename"),
        F.when(~is_quantity, F.col("measure")).alias("topprice"),
        F.col("sequence").cast("int").alias("sequence"))


def top_products(fact: DataFrame, year: int = 2020, n: int = 10) -> DataFrame:
    """The n best (sku_id, sku_name) groups of a year by lines and by revenue, stacked.

    Names are grouped exactly as stored, so a NULL, re-cased or padded name is its own
    group. Both rankings read one aggregate.
    """
    return stack_top_products(product_totals(in_year(fact, "order_date", year)), n)


def top_products_by_region(fact: DataFrame, region: DataFrame, year: int = 2020,
                           n: int = 10) -> DataFrame:
    """Per region of the current snapshot, the n SKUs with the highest revenue."""
    groups = (in_year(fact, "order_date", year)
              .groupBy("region_id", "sku_id")
              .agg(F.sum("final_total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
              .transform(with_dimension, region, "region_id", ["region_name"]))
    ranked = top_n_within(groups, ["region_id"],
                          [F.col("revenue").desc_nulls_last(), F.col("sku_id")], n, "rank")
    return ranked.select("region_id", "region_name", "rank", "sku_id", "revenue", "lines")


def sku_month_sales(fact: DataFrame) -> DataFrame:
    """Monthly lines, units and revenue per SKU, ranked by revenue within the month.

    Ranks come from global positions, so a month with many SKUs is spread over tasks.
    """
    groups = (fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                           "sku_id")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("sku_num").alias("units"),
                       F.sum("final_total_amount").alias("revenue")))
    placed = ordinal(groups, [F.col("year"), F.col("month"), F.col("revenue").desc_nulls_last(),
                              F.col("sku_id")], "position")
    # One row per calendar month, so it is always small enough to broadcast.
    firsts = placed.groupBy(F.col("year").alias("y"), F.col("month").alias("m")).agg(F.min("position").alias("first"))
    same_month = F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))
    return (placed.join(F.broadcast(firsts), same_month)
                  .select("year", "month", "sku_id", "lines", "units", "revenue",
                          (F.col("position") - F.col("first") + 1).cast("int").alias("sequence")))


def _buyers(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "user_id").where(F.col("user_id").isNotNull())


def sku_buyer_counts(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per SKU on order lines: lines, revenue and distinct buyers (0 when none)."""
    stats = fact.groupBy("sku_id").agg(F.count(F.lit(1)).alias("lines"),
                                       F.sum("final_total_amount").alias("revenue"))
    buyers = (fact.select("order_id", "sku_id").join(_buyers(orders), "order_id")
                  .groupBy("sku_id").agg(F.countDistinct("user_id").alias("buyers")))
    return (stats.join(buyers, "sku_id", "left")
                 .select("sku_id", "lines", "revenue",
                         F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers")))


def user_order_summary(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Per buyer: orders, lines, spend and first and last order time.

    Lines are summed per order before meeting the order headers, so the join input
    is one row per order, not per line. Order ids are unique among the headers, so
    counting them counts distinct orders without a second shuffle.
    """
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"),
                                             F.sum("final_total_amount").alias("_amount"))
    heads = orders.select("order_id", "user_id", "create_time").where(F.col("user_id").isNotNull())
    return (heads.join(per_order, "order_id", "left")
                 .groupBy("user_id")
                 .agg(F.count("order_id").alias("orders"),
                      F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
                      F.sum("_amount").alias("amount"),
                      F.min("create_time").alias("first_order"),
                      F.max("create_time").alias("last_order")))


def sku_revenue_median(fact: DataFrame, year: int = 2020) -> DataFrame:
    """Exact median line amount and line count per SKU for a year."""
    med = exact_median(in_year(fact, "order_date", year), ["sku_id"], "final_total_amount",
                       "median_amount", rows_name="lines")
    return med.select("sku_id", "lines", "median_amount")


def top_products_approx(fact: DataFrame, year: int = 2020, n: int = 10) -> DataFrame:
    """The n SKUs with the most lines in a year.

    Counts are combined map-side per partition, so each task holds one counter per
    SKU it sees and the shuffle carries one row per (partition, SKU); the counts are
    then exact, which is within any error bound.
    """
    counts = in_year(fact, "order_date", year).groupBy("sku_id").agg(F.count(F.lit(1)).alias("lines"))
    head = top_n(counts, [F.col("lines").desc(), F.col("sku_id")], n, "rank")
    return head.select("rank", "sku_id", "lines")


# ---- jobs over an export folder -------------------------------------------------------

def top_products_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replace the result table ``topten`` and return its rows."""
    path = f"{fresh_dir(spark, 'results')}/topten"
    write_table(top_products(read_export(spark, export_dir, "fact_order_detail")), path)
    return spark.read.parquet(path).select(*TOP_COLUMNS)


def top_products_by_region_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ten highest-revenue SKUs of each current region for 2020."""
    return top_products_by_region(read_export(spark, export_dir, "fact_order_detail"),
                                  read_export(spark, export_dir, "dim_region"))


def sku_month_sales_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Monthly lines, units and revenue per SKU with revenue ranks."""
    return sku_month_sales(read_export(spark, export_dir, "fact_order_detail"))


def sku_buyer_counts_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per SKU: lines, revenue and distinct buyers."""
    return sku_buyer_counts(read_export(spark, export_dir, "fact_order_detail"),
                            read_export(spark, export_dir, "fact_order_info"))


def user_order_summary_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per buyer: orders, lines, spend, first and last order."""
    return user_order_summary(read_export(spark, export_dir, "fact_order_info"),
                              read_export(spark, export_dir, "fact_order_detail"))


def sku_revenue_median_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exact median line amount and line count per SKU for 2020."""
    return sku_revenue_median(read_export(spark, export_dir, "fact_order_detail"))


def top_products_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The ten SKUs with the most 2020 order lines."""
    return top_products_approx(read_export(spark, export_dir, "fact_order_detail"))


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

YEAR_2020 = ("order_date >= TIMESTAMP '2020-01-01 00:00:00' "
             "AND order_date < TIMESTAMP '2021-01-01 00:00:00'")

TOP_PRODUCTS_SQL = f"""
WITH g AS (
  SELECT sku_id, sku_name, COUNT(order_id) AS quantity, SUM(final_total_amount) AS revenue
  FROM fact_order_detail WHERE {YEAR_2020} GROUP BY 1, 2),
q AS (SELECT *, row_number() OVER (ORDER BY quantity DESC, sku_id, sku_name NULLS FIRST) AS rn FROM g),
p AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, sku_id, sku_name NULLS FIRST) AS rn FROM g)
SELECT sku_id AS topquantityid, sku_name AS topquantityname, quantity AS topquantity,
       CAST(NULL AS BIGINT) AS toppriceid, CAST(NULL AS VARCHAR) AS toppricename,
       CAST(NULL AS DECIMAL(26,2)) AS topprice, CAST(rn AS INT) AS sequence
FROM q WHERE rn <= 10
UNION ALL
SELECT NULL, NULL, NULL, sku_id, sku_name, CAST(revenue AS DECIMAL(26,2)), CAST(rn AS INT)
FROM p WHERE rn <= 10"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
WITH r AS (SELECT id, region_name FROM dim_region
           WHERE etl_date = (SELECT max(etl_date) FROM dim_region)),
g AS (
  SELECT f.region_id, r.region_name, f.sku_id, SUM(f.final_total_amount) AS revenue,
         COUNT(*) AS lines
  FROM fact_order_detail f JOIN r ON f.region_id = r.id
  WHERE {YEAR_2020} GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY region_id
                 ORDER BY revenue DESC NULLS LAST, sku_id) AS rk FROM g)
SELECT region_id, region_name, CAST(rk AS INT) AS rank, sku_id, revenue, lines
FROM k WHERE rk <= 10"""

SKU_MONTH_SALES_SQL = """
WITH g AS (
  SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, sku_id,
         COUNT(*) AS lines, CAST(SUM(sku_num) AS BIGINT) AS units,
         SUM(final_total_amount) AS revenue
  FROM fact_order_detail GROUP BY 1, 2, 3)
SELECT year, month, sku_id, lines, units, revenue,
       CAST(row_number() OVER (PARTITION BY year, month
            ORDER BY revenue DESC NULLS LAST, sku_id) AS INT) AS sequence
FROM g"""

SKU_BUYER_COUNTS_SQL = """
WITH s AS (SELECT sku_id, COUNT(*) AS lines, SUM(final_total_amount) AS revenue
           FROM fact_order_detail GROUP BY 1),
b AS (SELECT f.sku_id, COUNT(DISTINCT o.user_id) AS buyers
      FROM fact_order_detail f JOIN fact_order_info o ON f.order_id = o.order_id
      WHERE o.user_id IS NOT NULL GROUP BY 1)
SELECT s.sku_id, s.lines, s.revenue, COALESCE(b.buyers, 0) AS buyers
FROM s LEFT JOIN b ON s.sku_id = b.sku_id"""

USER_ORDER_SUMMARY_SQL = """
WITH l AS (SELECT order_id, COUNT(*) AS n, SUM(final_total_amount) AS amount
           FROM fact_order_detail GROUP BY 1)
SELECT o.user_id, COUNT(DISTINCT o.order_id) AS orders, COALESCE(SUM(l.n), 0) AS lines,
       SUM(l.amount) AS amount, MIN(o.create_time) AS first_order,
       MAX(o.create_time) AS last_order
FROM fact_order_info o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.user_id IS NOT NULL
GROUP BY 1"""

SKU_REVENUE_MEDIAN_SQL = f"""
SELECT sku_id, COUNT(*) AS lines, median(CAST(final_total_amount AS DOUBLE)) AS median_amount
FROM fact_order_detail WHERE {YEAR_2020} GROUP BY 1"""

TOP_PRODUCTS_APPROX_SQL = f"""
WITH g AS (SELECT sku_id, COUNT(*) AS lines FROM fact_order_detail WHERE {YEAR_2020} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, sku_id) AS INT) AS rank, sku_id, lines
FROM g ORDER BY rank LIMIT 10"""
