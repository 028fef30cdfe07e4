"""SKUs that are bought together: pairs within orders, counted without listing a large order in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators.windows import top_n_within
from emporia.session import materialize
from emporia.sources.tables import read_export

# An order's SKUs are paired in groups of so many; two groups give at most the square in pairs.
GROUP_SIZE = 1000


def sku_pairs(items: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """``a, b`` (a < b) for every two SKUs of every order in the distinct ``items (order_id, sku_id)``.

    A large order is cut into groups of SKUs. Each two groups meet under a key of their own, so
    its pairs spread over many tasks; usual orders have one group and one key.
    """
    order = Window.partitionBy("order_id")
    grouped = items.select(
        "order_id", "sku_id",
        F.floor((F.row_number().over(order.orderBy("sku_id")) - 1) / group_size).alias("own"),
        F.floor((F.count(F.lit(1)).over(order) - 1) / group_size).alias("last"))
    keys = ["order_id", "low", "high"]
    left = grouped.select("order_id", F.col("own").alias("low"), F.explode(F.sequence("own", "last")).alias("high"),
                          F.col("sku_id").alias("a"))
    right = grouped.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("low"),
                           F.col("own").alias("high"), F.col("sku_id").alias("b"))
    return left.join(right, keys).where("a < b").select("a", "b")


def bought_together(lines: DataFrame, n: int = 5, group_size: int = GROUP_SIZE) -> DataFrame:
    """Per SKU the ``n`` others that share most orders with it, ties by smaller id.

    ``confidence`` is the share of the SKU's orders that also have the other one, ``lift`` how
    many times more that is than the other's share of all orders. Several lines of a SKU in an
    order count once; lines without an order or a SKU are left out.
    """
    items = materialize(lines.select("order_id", "sku_id").dropna().distinct())
    counted = sku_pairs(items, group_size).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    links = counted.select(F.explode(F.array(F.struct(F.col("a").alias("sku_id"), F.col("b").alias("other_sku_id")),
                                             F.struct(F.col("b").alias("sku_id"), F.col("a").alias("other_sku_id")))).alias("pair"),
                           "orders_together").select("pair.*", "orders_together")
    best = top_n_within(links, ["sku_id"], [F.desc("orders_together"), F.asc("other_sku_id")], n, "rank")
    orders = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    total = items.agg(F.count_distinct("order_id")).scalar()
    confidence = F.col("orders_together") / F.col("orders")
    return (best.join(orders, "sku_id").join(orders.toDF("other_sku_id", "other_orders"), "other_sku_id")
                .select("sku_id", F.col("rank").cast("int").alias("rank"), "other_sku_id", "orders_together", confidence.alias("confidence"),
                        (confidence / (F.col("other_orders") / total)).alias("lift")))


def bought_together_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The five SKUs most often ordered together with each exported SKU."""
    return bought_together(read_export(spark, export_dir, "fact_order_detail"))


BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, sku_id FROM fact_order_detail),
orders AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id),
links AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY orders_together DESC, other_sku_id) AS rank FROM links)
SELECT r.sku_id, CAST(rank AS INT) AS rank, other_sku_id, orders_together,
       orders_together / a.n AS confidence,
       orders_together / a.n / (b.n / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM ranked r JOIN orders a ON r.sku_id = a.sku_id JOIN orders b ON r.other_sku_id = b.sku_id
WHERE rank <= 5"""
