"""SVD of the user-by-SKU purchase matrix and the recommendations built on it.

The 0/1 purchase matrix A (one row per buyer, one column per SKU, uncentred) is built
as sparse vectors inside Spark and factored with MLlib's distributed ``RowMatrix``, over as
many tasks as the data has partitions. Only the k leading right singular vectors V
(SKUs x k) come back, as MLlib returns them. Everything per user stays in
Spark: profiles are a join and a sum, the global ranking is one dot product with the
mean unit profile, and per-user top lists are searched in Arrow batches among the rows of V,
cut into cells of near neighbours and broadcast in blocks of a bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from emporia.functions.vectors import norm, unit
from emporia.operators.windows import top_n, top_n_within
from emporia.operators.indexing import apply_index, dense_index
from emporia.operators.partitions import latest_partition
from emporia.plans.features import pairs_from_exports
from emporia.session import fresh_dir, materialize
from emporia.sources.tables import read_export

RANK = 5
TOP = 5
# Item factors are broadcast in blocks of at most this many SKUs (k doubles each).
MAX_BROADCAST_ITEMS = 1_000_000
# Scores a task holds at once, and scores one task computes in all.
SCORE_CELLS = 1_000_000
CELLS_PER_TASK = 500_000_000
# A row's search computes about this many times the square root of the number of SKUs.
SEARCHED = 60
# Factor rows shorter than this share of the longest are the solver's noise around zero.
ZERO_LENGTH = 1e-9


@dataclass
class Factorization:
    """The leading singular values and right singular vectors of the purchase matrix."""

    singular_values: list[float]
    factors: DataFrame  # sku_index, sku_id, factors array<double>
    indexed: DataFrame  # user_id, sku_id, sku_index
    v: np.ndarray       # n_items x k, rows in sku_index (= ascending sku_id) order
    n_users: int


def purchase_rows(indexed: DataFrame, n_items: int) -> DataFrame:
    """One sparse 0/1 MLlib vector per buyer, its set positions the bought SKU indexes.

    The vectors' parts are stored in the shared work folder and read back as vectors, so
    they are built without Python and without a list of the SKUs.
    """
    spark = indexed.sparkSession
    bought = F.sort_array(F.collect_set(F.col("sku_index").cast("int")))
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(n_items).alias("size"), "indices",
                      F.transform("indices", lambda _: F.lit(1.0)).alias("values"))
    path = fresh_dir(spark, "purchase-rows")
    (indexed.groupBy("user_id").agg(bought.alias("indices")).select(vector.alias("features"))
            .write.parquet(path))
    return spark.read.schema(StructType([StructField("features", VectorUDT())])).parquet(path)


def _signed(v: np.ndarray) -> np.ndarray:
    """Sign each column so that its entry of largest magnitude is positive."""
    v = v.copy()
    for c in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, c])))
        if v[i, c] < 0:
            v[:, c] = -v[:, c]
    return v


def factorize(pairs: DataFrame, k: int = RANK) -> Factorization:
    """Rank-k truncated SVD (s and V) of the 0/1 matrix of distinct (user_id, sku_id) pairs.

    Columns are SKUs in ascending id order (a dense index); rows need no index, as
    MLlib's row matrix is unordered and profiles are keyed by user id.
    """
    spark = pairs.sparkSession
    pairs = materialize(pairs.select("user_id", "sku_id"))
    sku_ids = dense_index(pairs, "sku_id", "sku_index")
    indexed = materialize(apply_index(pairs, sku_ids, "sku_id"))
    sizes = indexed.agg(F.count_distinct("user_id").alias("users"), (F.max("sku_index") + 1).alias("items")).first()
    n_users, n_items = int(sizes["users"] or 0), int(sizes["items"] or 0)
    if n_items == 0:
        return _empty(spark, indexed, k)
    rows = purchase_rows(indexed, n_items).persist()
    svd = RowMatrix(rows, n_users, n_items).computeSVD(min(k, n_items), computeU=False)
    rows.unpersist()
    s = list(np.asarray(svd.s.toArray(), dtype=float))
    v = np.asarray(svd.V.toArray(), dtype=float).reshape(n_items, -1)
    r = len(s)
    s += [0.0] * (k - r)
    v = np.hstack([_signed(v[:, :r]), np.zeros((n_items, k - r))])
    lengths = np.linalg.norm(v, axis=1)
    v[lengths < ZERO_LENGTH * lengths.max()] = 0.0
    table = pd.DataFrame({"sku_index": np.arange(n_items, dtype=np.int64),
                          "factors": v.tolist()})
    vectors = spark.createDataFrame(table, "sku_index long, factors array<double>")
    factors = vectors.join(sku_ids, "sku_index").select("sku_index", "sku_id", "factors")
    return Factorization(s, factors, indexed, v, n_users)


def _empty(spark: SparkSession, indexed: DataFrame, k: int) -> Factorization:
    """The factorization of a matrix without purchases: no factors, zero singular values."""
    factors = spark.createDataFrame([], "sku_index long, sku_id long, factors array<double>")
    return Factorization([0.0] * k, factors, indexed, np.zeros((0, k)), 0)


def singular_values(fz: Factorization) -> DataFrame:
    """The k largest singular values, one row per position (0.0 past the rank)."""
    spark = fz.indexed.sparkSession
    rows = [(i + 1, float(x)) for i, x in enumerate(fz.singular_values)]
    return spark.createDataFrame(rows, "position int, singular_value double")


def sku_factor_vectors(fz: Factorization) -> DataFrame:
    """Each SKU's row of the right singular vectors."""
    return fz.factors.select("sku_id", "factors")


def user_profiles(fz: Factorization) -> DataFrame:
    """Each buyer's profile A_u V: the sum of the factor rows of the SKUs it bought."""
    k = len(fz.singular_values)
    joined = fz.indexed.select("user_id", "sku_index").join(fz.factors.select("sku_index", "factors"),
                                                           "sku_index")
    sums = [F.sum(F.element_at("factors", i + 1)) for i in range(k)]
    return joined.groupBy("user_id").agg(F.array(*sums).alias("profile"))


def svd_recommend(fz: Factorization, n: int = TOP) -> DataFrame:
    """The n SKUs with the greatest mean cosine between user profiles and SKU factors.

    The mean over users of cos(p_u, V_j) is (sum of unit profiles) . V_j / |V_j| / N,
    so one aggregate over users and one dot product per SKU replace all pairs.
    """
    k = len(fz.singular_values)
    profiles = user_profiles(fz)
    units = profiles.select(unit(F.col("profile")).alias("u"))
    mean_dir = units.agg(F.array(*[F.sum(F.element_at("u", i + 1)) for i in range(k)])).scalar()
    users = F.lit(fz.n_users)
    v = F.col("factors")
    toward_mean = sum((F.element_at(mean_dir, i + 1) * F.element_at(v, i + 1) for i in range(k)),
                      F.lit(0.0))
    scored = fz.factors.select("sku_id", F.when(norm(v) > 0, toward_mean / (norm(v) * users))
                               .alias("score"))
    ranked = top_n(scored.where(F.col("score").isNotNull()),
                   [F.round("score", 9).desc(), F.col("sku_id").asc()], n, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sku_id", "score")


# ---- per-row top lists against the item factors -------------------------------------------

_TOP_SCHEMA = "row_id long, rank int, sku_index long, score double"


def _cells(w: np.ndarray, offset: int) -> dict[str, np.ndarray]:
    """Unit item vectors cut into cells of near neighbours, ordered by their smallest item.

    The widest coordinate is halved until no cell has more than about half the square root of
    the items, so the number of cells grows like the square root as well. Zero vectors are in none.
    """
    size = max(32, int(len(w) ** 0.5) // 2)
    cells, todo = [], [np.flatnonzero(np.linalg.norm(w, axis=1) > 0)]
    while todo:
        at = todo.pop()
        if len(at) > size:
            at = at[np.argsort(w[at, np.ptp(w[at], axis=0).argmax()], kind="stable")]
            todo += [at[:len(at) // 2], at[len(at) // 2:]]
        elif len(at):
            cells.append(np.sort(at))
    cells.sort(key=lambda at: at[0])
    vectors = np.full((len(cells), w.shape[1], size), np.nan)
    items = np.full((len(cells), size), -1, dtype=np.int64)
    centre, radius = np.zeros((len(cells), w.shape[1])), np.zeros(len(cells))
    for i, at in enumerate(cells):
        vectors[i, :, :len(at)], items[i, :len(at)] = w[at].T, at + offset
        centre[i] = w[at].mean(axis=0)
        radius[i] = np.linalg.norm(w[at] - centre[i], axis=1).max() + 1e-15
    cell, place = np.full(len(w), -1), np.zeros(len(w), dtype=np.int64)
    for i, at in enumerate(cells):
        cell[at], place[at] = i, np.arange(len(at))
    return {"vectors": vectors, "items": items, "centre": centre, "radius": radius, "cell": cell, "place": place}


def _top_searcher(block, offset: int, n: int, most: int):
    """Find the best items of rows (direction s, divisor c, excluded SKU indexes) in one item block.

    For unit vectors a product is 1 less half their squared distance, so a cell's centre and
    radius bound the scores of all its items. Each row looks into its most promising cells first
    and stops when no other cell can hold a better item; the result is that of scoring them all.

    The returned function refers only to NumPy, pandas and its own closure, so Spark
    ships it by value and executors need nothing from this package.
    """

    def search(s, excluded, cells):
        """Row, item and score of the n best items of every row, in the order of their ranks."""
        vectors, items, centre = cells["vectors"], cells["items"], cells["centre"]
        size = items.shape[1]
        length = np.linalg.norm(s, axis=1)
        far = 1 + (centre ** 2).sum(axis=1) - 2 * (s / np.maximum(length, 1e-300)[:, None]) @ centre.T
        gap = np.maximum(np.sqrt(np.maximum(far - 1e-15, 0)) - cells["radius"], 0)
        # The greatest score that a cell may hold, NaN once the row has looked into it.
        bound = np.round(length[:, None] * (1 - gap * gap / 2) + 1e-14, 9)
        owner = np.repeat(np.arange(len(s)), [len(e) for e in excluded])
        gone = np.concatenate([np.asarray(e, dtype=np.int64) for e in excluded]) - offset
        here = (gone >= 0) & (gone < len(cells["cell"]))
        owner, gone = owner[here], gone[here]
        key, item = np.full((len(s), n), -np.inf), np.full((len(s), n), np.iinfo(np.int64).max)
        score = np.zeros((len(s), n))
        todo = [(np.arange(len(s)), min(4, len(items)))]
        while todo:
            rows, take = todo.pop()
            if len(rows) > 1 and len(rows) * take * size > most:
                todo += [(rows[:len(rows) // 2], take), (rows[len(rows) // 2:], take)]
                continue
            near = np.argpartition(-bound[rows], take - 1, axis=1)[:, :take]
            # Negative scores: NaN (no item, or one that does not count) sorts behind all others.
            found = (-s[rows][:, None, None, :] @ vectors[near])[:, :, 0, :]
            found[np.isnan(np.take_along_axis(bound[rows], near, axis=1))] = np.nan
            at = np.full(len(s), -1)
            at[rows] = np.arange(len(rows))
            slot = np.full((len(rows), len(items)), -1)
            np.put_along_axis(slot, near, np.arange(take)[None, :], axis=1)
            r, g = at[owner], gone
            r, g = r[r >= 0], g[r >= 0]
            t = np.where(cells["cell"][g] >= 0, slot[r, cells["cell"][g]], -1)
            found[r[t >= 0], t[t >= 0], cells["place"][g[t >= 0]]] = np.nan
            found = found.reshape(len(rows), -1)
            last = np.partition(found, min(n, found.shape[1]) - 1, axis=1)[:, min(n, found.shape[1]) - 1]
            r, c = np.nonzero(found <= np.where(np.isnan(last), np.inf, last + 2e-9)[:, None])
            # Merge them with the row's best so far: higher rounded scores first, then smaller items.
            old_r, old_c = np.nonzero(np.isfinite(key[rows]))
            all_r = np.concatenate([r, old_r])
            all_score = np.concatenate([-found[r, c], score[rows][old_r, old_c]])
            all_item = np.concatenate([items[near[r, c // size], c % size], item[rows][old_r, old_c]])
            all_key = np.round(all_score, 9)
            order = np.lexsort((all_item, -all_key, all_r))
            r = all_r[order]
            rank = np.arange(len(r)) - np.searchsorted(r, r)
            order, r, rank = order[rank < n], rows[r[rank < n]], rank[rank < n]
            key[r, rank], item[r, rank], score[r, rank] = all_key[order], all_item[order], all_score[order]
            bound[rows[:, None], near] = np.nan
            left, worst = bound[rows], key[rows, -1:]
            more = ((left > worst) | ((left == worst) & (items[:, 0] < item[rows, -1:]))).any(axis=1)
            if more.any():
                todo.append((rows[more], min(2 * take, len(items))))
        r, rank = np.nonzero(np.isfinite(key))
        return r, rank, item[r, rank], score[r, rank]

    def run(batches):
        cells = block.value
        chunk = max(1, most // max(1, len(cells["items"])))
        for pdf in batches:
            for start in range(0, len(pdf) if len(cells["items"]) else 0, chunk):
                part = pdf.iloc[start:start + chunk]
                s = np.vstack(part["s"].to_numpy()) / part["c"].to_numpy()[:, None]
                r, rank, item, score = search(s, part["excluded"].to_numpy(), cells)
                yield pd.DataFrame({"row_id": part["row_id"].to_numpy()[r].astype("int64"), "rank": (rank + 1).astype("int32"),
                                    "sku_index": item, "score": score})

    return run


def top_items(rows: DataFrame, v: np.ndarray, n: int = TOP, n_rows: int | None = None) -> DataFrame:
    """Per row, the n SKUs j (not excluded) with the greatest s . unit(V_j) / c.

    ``rows`` has row_id, s (array<double>), c (double) and excluded (array<long>). The
    unit item vectors are broadcast in blocks of at most MAX_BROADCAST_ITEMS; with more
    than one block, each block's top n per row are merged by one more ranking. Given
    the row count, rows are spread over all cores, and so that no task computes much more
    than CELLS_PER_TASK scores.
    """
    spark = rows.sparkSession
    if n_rows:
        cells = n_rows * SEARCHED * max(1, v.shape[0]) ** 0.5
        rows = rows.repartition(max(spark.sparkContext.defaultParallelism, math.ceil(cells / CELLS_PER_TASK)))
    lengths = np.linalg.norm(v, axis=1)
    w = np.divide(v, lengths[:, None], out=np.zeros_like(v), where=lengths[:, None] > 0)
    parts = []
    for offset in range(0, max(1, w.shape[0]), MAX_BROADCAST_ITEMS):
        block = spark.sparkContext.broadcast(_cells(w[offset:offset + MAX_BROADCAST_ITEMS], offset))
        parts.append(rows.mapInPandas(_top_searcher(block, offset, n, SCORE_CELLS), _TOP_SCHEMA))
    if len(parts) == 1:
        return parts[0]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return top_n_within(merged.drop("rank"), ["row_id"],
                        [F.round("score", 9).desc(), F.col("sku_index").asc()], n, "rank")


def svd_recommend_per_user(fz: Factorization, n: int = TOP, users: DataFrame | None = None) -> DataFrame:
    """Per buyer, the n unbought SKUs with the greatest mean cosine to the SKUs it bought.

    With ``users (user_id)`` only these buyers are scored.

    The mean over bought i of cos(V_i, V_j) is (sum of unit V_i) . unit(V_j) / count,
    so each user is one direction, scored against the item factors in batches.
    """
    k = len(fz.singular_values)
    units = fz.factors.select("sku_index", unit(F.col("factors")).alias("u"))
    bought = fz.indexed.select("user_id", "sku_index")
    if users is not None:
        bought = bought.join(users.select("user_id"), "user_id", "left_semi")
    per_user = (bought.join(units, "sku_index", "left")
                .groupBy("user_id")
                .agg(F.array(*[F.sum(F.element_at("u", i + 1)) for i in range(k)]).alias("s"),
                     F.count("u").cast("double").alias("c"),
                     F.collect_list("sku_index").alias("excluded"))
                .where(F.col("c") > 0)
                .withColumnRenamed("user_id", "row_id"))
    tops = top_items(per_user, fz.v, n, fz.n_users)
    skus = fz.factors.select("sku_index", "sku_id")
    return tops.join(skus, "sku_index").select(F.col("row_id").alias("user_id"), "rank", "sku_id",
                                               "score")


def item_similarity_top_n(fz: Factorization, n: int = TOP) -> DataFrame:
    """Per SKU with a non-zero factor row, the n other SKUs of the most similar rows."""
    rows = (fz.factors.where(norm(F.col("factors")) > 0)
            .select(F.col("sku_index").alias("row_id"), unit(F.col("factors")).alias("s"),
                    F.lit(1.0).alias("c"), F.array("sku_index").alias("excluded")))
    tops = top_items(rows, fz.v, n, fz.v.shape[0])
    skus = fz.factors.select("sku_index", "sku_id")
    named = (tops.join(skus.withColumnRenamed("sku_index", "row_id"), "row_id")
                 .join(skus.withColumnRenamed("sku_id", "similar_sku_id"), "sku_index"))
    return named.select("sku_id", "rank", "similar_sku_id", F.col("score").alias("similarity"))


# ---- jobs over an export folder -------------------------------------------------------

def factorize_exports(spark: SparkSession, export_dir: str, k: int = RANK) -> Factorization:
    """Factor the purchase matrix of an export folder."""
    return factorize(pairs_from_exports(spark, export_dir), k)


def user_sku_svd_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The five largest singular values of the purchase matrix."""
    return singular_values(factorize_exports(spark, export_dir))


def sku_factor_vectors_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each purchased SKU's rank-5 factor vector."""
    return sku_factor_vectors(factorize_exports(spark, export_dir))


def user_profile_vectors_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Each buyer's rank-5 profile."""
    return user_profiles(factorize_exports(spark, export_dir))


def svd_recommend_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The five SKUs closest on average to all user profiles."""
    return svd_recommend(factorize_exports(spark, export_dir))


def svd_recommend_per_user_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per buyer, five unbought SKUs closest to what it bought."""
    return svd_recommend_per_user(factorize_exports(spark, export_dir))


def svd_recommend_for_users_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """As ``svd_recommend_per_user_job``, only for the buyers whose orders came with the newest load."""
    newest = latest_partition(read_export(spark, export_dir, "fact_order_info"))
    buyers = newest.where("user_id is not null").select("user_id").distinct()
    return svd_recommend_per_user(factorize_exports(spark, export_dir), users=buyers)


def item_similarity_top_n_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Per SKU, the five most similar other SKUs."""
    return item_similarity_top_n(factorize_exports(spark, export_dir))
