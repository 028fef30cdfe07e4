"""Judging the recommenders on past orders: who later buys what would have been recommended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.dates import ts_literal
from emporia.plans.features import purchase_pairs, unbought_popular_skus
from emporia.plans.recommend import factorize, svd_recommend_per_user
from emporia.session import materialize
from emporia.sources.tables import read_export

CUT = "2020-10-01 00:00:00"


def recommendations(past: DataFrame, users: DataFrame, n: int = 5) -> dict[str, DataFrame]:
    """By method, ``user_id, sku_id`` of the ``n`` SKUs recommended to each of ``users (user_id)``.

    They depend on the purchase pairs ``past (user_id, sku_id)`` alone.
    """
    return {"svd": svd_recommend_per_user(factorize(past), n, users).select("user_id", "sku_id"),
            "popular": unbought_popular_skus(past, n).join(users, "user_id", "left_semi").select("user_id", "sku_id")}


def hit_rates(past: DataFrame, future: DataFrame, n: int = 5) -> DataFrame:
    """``method, buyers, hit_rate``: how many buyers later buy a SKU that was recommended to them.

    Tested are buyers of ``past`` with a pair in ``future`` that they did not have before. The
    rate is NULL if there are none. Both are read several times.
    """
    bought_later = materialize(future.join(past, ["user_id", "sku_id"], "left_anti")
                                     .join(past.select("user_id").distinct(), "user_id", "left_semi"))
    tested = bought_later.select("user_id").distinct()
    buyers = tested.agg(F.count(F.lit(1))).scalar()
    rows = []
    for method, advised in recommendations(past, tested, n).items():
        hit = advised.join(bought_later, ["user_id", "sku_id"], "left_semi").select("user_id").distinct()
        rows.append(hit.agg(F.lit(method).alias("method"), F.count(F.lit(1)).alias("hits")))
    return (reduce(DataFrame.unionByName, rows).withColumn("buyers", buyers)
            .select("method", "buyers", F.try_divide("hits", "buyers").alias("hit_rate")))


def pairs_around(detail: DataFrame, orders: DataFrame, dim_sku: DataFrame, cut: str = CUT) -> tuple[DataFrame, DataFrame]:
    """Purchase pairs of the orders before ``cut`` and of those from then on, found in one pass and stored."""
    dated = orders.withColumn("is_past", F.col("create_time") < ts_literal(cut))
    pairs = materialize(purchase_pairs(detail, dated, dim_sku, "is_past"))
    return pairs.where("is_past").drop("is_past"), pairs.where("not is_past").drop("is_past")


def recommendation_hit_rate_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hit rates of both recommenders on the exported orders, split at 1 October 2020."""
    return hit_rates(*pairs_around(*(read_export(spark, export_dir, t) for t in ("fact_order_detail", "fact_order_info", "dim_sku_info"))))
