"""Buyers split into segments of similar taste, by k-means over their purchase profiles.

K-means ends in a different split for each start, so many starts are tried, on a summary: the
profiles are counted in the cells of a fixed grid, whose number does not grow with the buyers.
The best centres found there are then moved over all buyers in Spark until the cost stays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.vectors import element_sums, unit
from emporia.plans.recommend import Factorization, factorize_exports, user_profiles
from emporia.session import materialize

# A unit vector of five numbers falls into one of at most 11**5 cells of this width.
CELL = 0.2
STARTS, MOVES = 40, 30


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((points[:, None] - centres) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def best_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS) -> np.ndarray:
    """The centres of the cheapest split of weighted points found from ``starts`` spread-out starts."""
    rng, best, least = np.random.default_rng(7), points[:1], np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:  # far points are the likelier next centres
            chance = weights * _nearest(points, centres)[1]
            if not chance.sum():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
        cost = np.inf
        for _ in range(MOVES):
            own, distance = _nearest(points, centres)
            before, cost = cost, float((weights * distance).sum())
            if cost >= before * (1 - 1e-6):
                break
            for i in np.unique(own):
                centres[i] = np.average(points[own == i], axis=0, weights=weights[own == i])
        if cost < least:
            best, least = centres, cost
    return best


def _segment(profile: Column, centres: np.ndarray) -> Column:
    """The 1-based number of the nearest centre; of equally near ones the first."""
    def distance(centre: np.ndarray) -> Column:
        return sum((F.pow(F.element_at(profile, i + 1) - float(x), 2) for i, x in enumerate(centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(i + 1).alias("segment")) for i, c in enumerate(centres)]))


def segment_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """``user_id, segment`` for ``profiles (user_id, profile)``; 1 to k, NULL for a zero profile.

    Only a profile's direction counts. Equal directions share a segment. With fewer than k
    different directions there are fewer segments.
    """
    # Rounding keeps buyers of the same SKUs together, whose sums may differ in the last digits.
    direction = F.transform(unit(F.col("profile")), lambda x: F.round(x, 9))
    profiles = materialize(profiles.select("user_id", direction.alias("unit")))
    known = profiles.where("unit is not null")
    first = known.select(F.size("unit").alias("width")).first()
    if first is None:
        return profiles.select("user_id", F.lit(None).cast("int").alias("segment"))
    sums = [total.alias(f"s{i}") for i, total in enumerate(element_sums(F.col("unit"), first.width))]
    cells = (known.groupBy(F.transform("unit", lambda x: F.round(x / CELL).cast("int")).alias("cell"))
                  .agg(F.count(F.lit(1)).alias("n"), *sums).drop("cell").toPandas().to_numpy(float))
    centres = best_centres(cells[:, 1:] / cells[:, :1], cells[:, 0], k)
    cost = np.inf
    for _ in range(MOVES):
        near = known.withColumn("near", _segment(F.col("unit"), centres))
        moved = near.groupBy("near.segment").agg(F.count(F.lit(1)).alias("n"), F.sum("near.d").alias("cost"), *sums).toPandas()
        before, cost = cost, float(moved.cost.sum())
        if cost >= before * (1 - 1e-4):
            break
        centres = centres.copy()
        centres[moved.segment.to_numpy() - 1] = moved[[f"s{i}" for i in range(first.width)]].to_numpy() / moved[["n"]].to_numpy()
    return profiles.select("user_id", F.when(F.col("unit").isNotNull(), _segment(F.col("unit"), centres)["segment"]).alias("segment"))


def buyer_segments(fz: Factorization, k: int = 5) -> DataFrame:
    """Each buyer's segment, from the directions of the profiles in the purchase matrix's factor space."""
    return segment_profiles(user_profiles(fz), k)


def buyer_segments_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Five segments of the exported buyers."""
    return buyer_segments(factorize_exports(spark, export_dir))
