"""Purchase features: user/SKU pairs, dense indexes, baskets and one-hot rows.

The pairs are the distinct (user, SKU) purchases: order lines joined to their order
header (for the buyer) and to the current SKU snapshot (to keep known SKUs only). Ids
are mapped to dense 0-based indexes in ascending id order, computed by range
partitioning rather than by gathering the ids on one machine.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.operators.aggregates import baskets
from emporia.operators.indexing import apply_index, dense_index, ordinal
from emporia.operators.partitions import latest_partition
from emporia.operators.windows import top_n
from emporia.session import fresh_dir, materialize
from emporia.sources.sinks import write_text
from emporia.sources.tables import read_csv, read_export

INDEXED_PAIRS_DDL = "user_id BIGINT, sku_id BIGINT, user_index BIGINT, sku_index BIGINT"


def purchase_pairs(detail: DataFrame, orders: DataFrame, dim_sku: DataFrame, *apart: str) -> DataFrame:
    """Distinct (user_id, sku_id) purchases of known buyers and current SKUs, all years.

    Purchases that differ in the order columns ``apart`` are told apart by them.
    """
    skus = latest_partition(dim_sku).select(F.col("id").alias("sku_id"))
    buyers = orders.select("order_id", "user_id", *apart).where(F.col("user_id").isNotNull())
    return (detail.select("order_id", "sku_id")
                  .join(skus, "sku_id", "left_semi")
                  .join(buyers, "order_id")
                  .select("user_id", "sku_id", *apart)
                  .distinct())


def index_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs with ``user_index`` and ``sku_index`` attached.

    The distinct pairs are read three times (two indexes and the join), so they are
    checkpointed once rather than recomputed from the order lines each time.
    """
    pairs = materialize(pairs)
    users = dense_index(pairs, "user_id", "user_index")
    skus = dense_index(pairs, "sku_id", "sku_index")
    indexed = apply_index(apply_index(pairs, users, "user_id"), skus, "sku_id")
    return indexed.select("user_id", "sku_id", "user_index", "sku_index")


def pair_lines(indexed: DataFrame) -> DataFrame:
    """One text line ``user_index:sku_index`` per pair."""
    return indexed.select(F.concat_ws(":", F.col("user_index").cast("string"),
                                      F.col("sku_index").cast("string")).alias("value"))


def pair_lines_preview(indexed: DataFrame, n: int = 5) -> DataFrame:
    """The first n ``user_index:sku_index`` lines in index order, numbered from 1."""
    head = top_n(indexed, [F.col("user_index"), F.col("sku_index")], n, "line")
    return head.select(F.col("line").cast("int").alias("line"),
                       F.concat_ws(":", F.col("user_index").cast("string"),
                                   F.col("sku_index").cast("string")).alias("value"))


def sku_count(indexed: DataFrame) -> DataFrame:
    """One row: the number of distinct SKUs (the width of a purchase row)."""
    return indexed.agg((F.max("sku_index") + 1).cast("int").alias("size"))


def user_one_hot(indexed: DataFrame) -> DataFrame:
    """One sparse 0/1 purchase row per user: width and the ascending set positions."""
    width = sku_count(indexed).scalar()
    rows = indexed.groupBy("user_id", "user_index").agg(
        F.sort_array(F.collect_list(F.col("sku_index").cast("int"))).alias("indices"))
    return rows.select("user_id", "user_index", width.alias("size"), "indices")


def one_hot_preview(pairs: DataFrame, n: int = 5) -> DataFrame:
    """The first n positions of the purchase row of the user with the smallest id.

    Position i is the i-th smallest SKU id of the pairs, so the n smallest ids (a
    per-partition top n) are all that is needed; no full index is built.
    """
    first_user = pairs.agg(F.min("user_id")).scalar()
    skus = top_n(pairs.select("sku_id").distinct(), [F.col("sku_id").asc()], n, "_pos")
    bought = pairs.where(F.col("user_id") == first_user).select("sku_id", F.lit(1.0).alias("_hit"))
    return (skus.join(bought, "sku_id", "left")
                .select((F.col("_pos") - 1).cast("int").alias("position"),
                        F.coalesce("_hit", F.lit(0.0)).alias("value")))


def user_purchase_baskets(pairs: DataFrame) -> DataFrame:
    """Each buyer's distinct SKU ids as one ascending list."""
    return (baskets(pairs, "user_id", "sku_id", "skus")
            .withColumn("n_skus", F.size("skus").cast("int")))


def sku_string_index(pairs: DataFrame) -> DataFrame:
    """SKU ids read as text, indexed in code-point order of the text ('1' < '10' < '2')."""
    text = pairs.select(F.col("sku_id").cast("string").alias("sku_id"))
    return dense_index(text, "sku_id", "sku_index")


def sku_one_hot_encode(pairs: DataFrame) -> DataFrame:
    """One-hot SKU vectors of width n-1; the last SKU in text order is all zeros."""
    indexed = sku_string_index(pairs)
    n = indexed.agg(F.count(F.lit(1)).cast("int")).scalar()
    idx = F.col("sku_index").cast("int")
    return indexed.select(
        "sku_id", "sku_index", (n - 1).alias("size"),
        F.when(idx < n - 1, F.array(idx)).otherwise(F.array().cast("array<int>")).alias("indices"))


def user_sku_assemble(pairs: DataFrame) -> DataFrame:
    """Each pair's one-hot SKU column assembled into a ``features`` vector.

    The SKU text index feeds ``OneHotEncoder`` (last category dropped) and
    ``VectorAssembler``, as a feature pipeline over the pairs would.
    """
    pairs = materialize(pairs)
    text_index = sku_string_index(pairs)
    rows = (pairs.select("user_id", F.col("sku_id").cast("string").alias("sku_id"))
                 .join(text_index, "sku_id")
                 .withColumn("sku_index", F.col("sku_index").cast("double")))
    encoded = (OneHotEncoder(inputCol="sku_index", outputCol="sku_vec", dropLast=True)
               .fit(rows).transform(rows))
    assembled = VectorAssembler(inputCols=["sku_vec"], outputCol="features").transform(encoded)
    return assembled.select("user_id", "sku_id", "features")


def unbought_popular_skus(pairs: DataFrame, n: int = 5) -> DataFrame:
    """Per user, the n SKUs with the most buyers that the user has not bought.

    With SKUs ranked globally (1-based, by buyers then id) and a user's bought ranks
    r_1 < r_2 < ..., the k-th unbought rank is k + #{i : r_i - i < k}. So each user
    needs only its own bought ranks, never a pairing with every SKU.
    """
    pairs = materialize(pairs)
    popularity = pairs.groupBy("sku_id").agg(F.count(F.lit(1)).alias("buyers"))
    ranking = ordinal(popularity, [F.col("buyers").desc(), F.col("sku_id").asc()], "_r0")
    ranking = ranking.select("sku_id", "buyers", (F.col("_r0") + 1).alias("rank_all"))
    total = ranking.agg(F.count(F.lit(1))).scalar()
    mine = pairs.join(ranking.select("sku_id", "rank_all"), "sku_id")
    w = Window.partitionBy("user_id").orderBy("rank_all")
    gaps = mine.withColumn("_gap", F.col("rank_all") - F.row_number().over(w))
    counts = gaps.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("_gap") < k, 1).otherwise(0)).alias(f"_c{k}") for k in range(1, n + 1)])
    wanted = counts.select(
        "user_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("rank"), (F.lit(k) + F.col(f"_c{k}")).alias("rank_all"))
                            for k in range(1, n + 1)])).alias("_w"))
    wanted = wanted.select("user_id", "_w.rank", "_w.rank_all").where(F.col("rank_all") <= total)
    return (wanted.join(ranking, "rank_all")
                  .select("user_id", F.col("rank").cast("int").alias("rank"), "sku_id", "buyers"))


# ---- jobs over an export folder -------------------------------------------------------

def pairs_from_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """The distinct purchase pairs of an export folder."""
    return purchase_pairs(read_export(spark, export_dir, "fact_order_detail"),
                          read_export(spark, export_dir, "fact_order_info"),
                          read_export(spark, export_dir, "dim_sku_info"))


def user_sku_index_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Index the pairs, save them as ``user_index:sku_index`` lines, return the pairs."""
    indexed = materialize(index_pairs(pairs_from_exports(spark, export_dir)))
    write_text(pair_lines(indexed), f"{fresh_dir(spark, 'pairs-text')}")
    return indexed


def user_sku_pairs_preview_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The first five indexed purchase pairs as ``user_index:sku_index`` lines."""
    return pair_lines_preview(index_pairs(pairs_from_exports(spark, export_dir)))


def user_sku_pairs_text_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Save the indexed pairs as ``user_index:sku_index`` lines and read them back."""
    path = fresh_dir(spark, "pairs-text")
    write_text(pair_lines(index_pairs(pairs_from_exports(spark, export_dir))), path)
    return spark.read.text(path)


def user_sku_one_hot_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Save the indexed pairs as CSV, read them back with a declared schema, encode."""
    path = fresh_dir(spark, "pairs-csv")
    index_pairs(pairs_from_exports(spark, export_dir)).write.option("header", "true").csv(path)
    return user_one_hot(read_csv(spark, path, INDEXED_PAIRS_DDL))


def one_hot_preview_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The first five purchase-row values of the user with the smallest id."""
    return one_hot_preview(materialize(pairs_from_exports(spark, export_dir)))


def user_purchase_baskets_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each buyer's sorted list of distinct purchased SKUs."""
    return user_purchase_baskets(pairs_from_exports(spark, export_dir))


def user_dense_index_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dense 0-based index of every ordering user id."""
    return dense_index(read_export(spark, export_dir, "fact_order_info"), "user_id", "user_index")


def sku_dense_index_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dense 0-based index of every SKU id on an order line."""
    return dense_index(read_export(spark, export_dir, "fact_order_detail"), "sku_id", "sku_index")


def sku_string_index_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Purchased SKU ids indexed in text order."""
    return sku_string_index(pairs_from_exports(spark, export_dir))


def sku_one_hot_encode_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """One-hot vectors of the purchased SKUs, last category dropped."""
    return sku_one_hot_encode(pairs_from_exports(spark, export_dir))


def user_sku_assemble_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each purchase pair's one-hot SKU column assembled into a vector."""
    return user_sku_assemble(pairs_from_exports(spark, export_dir))


def unbought_popular_skus_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per buyer, the five most-bought SKUs it has not bought."""
    return unbought_popular_skus(pairs_from_exports(spark, export_dir))


# ---- reference SQL (DuckDB and Spark) ---------------------------------------------------

PAIRS_SQL = """
WITH s AS (SELECT id FROM dim_sku_info WHERE etl_date = (SELECT max(etl_date) FROM dim_sku_info)),
pairs AS (
  SELECT DISTINCT o.user_id, f.sku_id
  FROM fact_order_detail f
  JOIN fact_order_info o ON f.order_id = o.order_id
  WHERE o.user_id IS NOT NULL AND f.sku_id IN (SELECT id FROM s)),
u AS (SELECT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index
      FROM (SELECT DISTINCT user_id FROM pairs)),
k AS (SELECT sku_id, dense_rank() OVER (ORDER BY sku_id) - 1 AS sku_index
      FROM (SELECT DISTINCT sku_id FROM pairs)),
indexed AS (
  SELECT p.user_id, p.sku_id, CAST(u.user_index AS BIGINT) AS user_index,
         CAST(k.sku_index AS BIGINT) AS sku_index
  FROM pairs p JOIN u ON p.user_id = u.user_id JOIN k ON p.sku_id = k.sku_id)"""

USER_SKU_INDEX_SQL = PAIRS_SQL + "\nSELECT user_id, sku_id, user_index, sku_index FROM indexed"

USER_SKU_PAIRS_TEXT_SQL = PAIRS_SQL + """
SELECT CAST(user_index AS VARCHAR) || ':' || CAST(sku_index AS VARCHAR) AS value FROM indexed"""

USER_SKU_PAIRS_PREVIEW_SQL = PAIRS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY user_index, sku_index) AS INT) AS line,
       CAST(user_index AS VARCHAR) || ':' || CAST(sku_index AS VARCHAR) AS value
FROM indexed ORDER BY user_index, sku_index LIMIT 5"""

USER_SKU_ONE_HOT_SQL = PAIRS_SQL + """
SELECT user_id, user_index, CAST((SELECT count(*) FROM k) AS INT) AS size,
       list_sort(list(CAST(sku_index AS INT))) AS indices
FROM indexed GROUP BY user_id, user_index"""

ONE_HOT_PREVIEW_SQL = PAIRS_SQL + """
SELECT CAST(k.sku_index AS INT) AS position,
       CASE WHEN EXISTS (SELECT 1 FROM indexed i WHERE i.sku_id = k.sku_id
                         AND i.user_id = (SELECT min(user_id) FROM pairs)) THEN 1.0 ELSE 0.0 END
         AS value
FROM k WHERE k.sku_index < 5"""

USER_PURCHASE_BASKETS_SQL = PAIRS_SQL + """
SELECT user_id, list_sort(list(sku_id)) AS skus, CAST(count(*) AS INT) AS n_skus
FROM pairs GROUP BY user_id"""

USER_DENSE_INDEX_SQL = """
SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS BIGINT) AS user_index
FROM (SELECT DISTINCT user_id FROM fact_order_info WHERE user_id IS NOT NULL)"""

SKU_DENSE_INDEX_SQL = """
SELECT sku_id, CAST(dense_rank() OVER (ORDER BY sku_id) - 1 AS BIGINT) AS sku_index
FROM (SELECT DISTINCT sku_id FROM fact_order_detail WHERE sku_id IS NOT NULL)"""

_TEXT_INDEX = """,
t AS (SELECT sku_id, CAST(row_number() OVER (ORDER BY sku_id) - 1 AS BIGINT) AS sku_index
      FROM (SELECT DISTINCT CAST(sku_id AS VARCHAR) AS sku_id FROM pairs))"""

SKU_STRING_INDEX_SQL = PAIRS_SQL + _TEXT_INDEX + "\nSELECT sku_id, sku_index FROM t"

SKU_ONE_HOT_ENCODE_SQL = PAIRS_SQL + _TEXT_INDEX + """
SELECT sku_id, sku_index, CAST((SELECT count(*) FROM t) - 1 AS INT) AS size,
       CASE WHEN sku_index < (SELECT count(*) FROM t) - 1 THEN [CAST(sku_index AS INT)]
            ELSE CAST([] AS INT[]) END AS indices
FROM t"""

UNBOUGHT_POPULAR_SKUS_SQL = PAIRS_SQL + """,
pop AS (SELECT sku_id, count(*) AS buyers FROM pairs GROUP BY sku_id),
users AS (SELECT DISTINCT user_id FROM pairs),
cand AS (
  SELECT u.user_id, p.sku_id, p.buyers,
         row_number() OVER (PARTITION BY u.user_id ORDER BY p.buyers DESC, p.sku_id) AS rk
  FROM users u CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM pairs x WHERE x.user_id = u.user_id AND x.sku_id = p.sku_id))
SELECT user_id, CAST(rk AS INT) AS rank, sku_id, buyers FROM cand WHERE rk <= 5"""
