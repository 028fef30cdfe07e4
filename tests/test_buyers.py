"""Baskets, wide lines, segments and the recommenders' hit rates against brute force."""

import os
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.plans import baskets, evaluation, recommend, segments, wide_lines
from emporia.session import fresh_dir
from emporia.sources.tables import read_export


@pytest.mark.parametrize("group_size", [1000, 3])
def test_pairs_of_a_huge_order_are_spread_and_complete(spark, group_size):
    rng = random.Random(1)
    orders = {i: rng.sample(range(50), rng.randint(1, 6)) for i in range(60)} | {99: list(range(50))}
    lines = spark.createDataFrame([(o, s) for o, own in orders.items() for s in own * 2] + [(None, 1), (5, None)], "order_id long, sku_id long")
    pairs = baskets.sku_pairs(lines.dropna().distinct(), group_size)
    want = Counter(p for own in orders.values() for p in combinations(sorted(own), 2))
    assert Counter(map(tuple, pairs.collect())) == want
    got = baskets.bought_together(lines, 5, group_size).where("sku_id = 7").orderBy("rank").collect()
    near = sorted(((-n, a + b - 7) for (a, b), n in want.items() if 7 in (a, b)))[:5]
    assert [(-r.orders_together, r.other_sku_id) for r in got] == near
    size = {s: sum(s in own for own in orders.values()) for s in range(50)}
    assert all(np.isclose(r.lift, r.orders_together * len(orders) / size[7] / size[r.other_sku_id]) for r in got)


def test_every_line_is_kept_or_quarantined_once_also_after_a_rerun(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_export(spark, folder, t) for t in ("fact_order_detail", "fact_order_info", "dim_sku_info", "dim_province", "dim_region")]
    path = fresh_dir(spark, "t-wide")
    for _ in range(2):
        wide_lines.write_wide_lines(wide_lines.classified_lines(*tables), path)
        kept, aside = (spark.read.parquet(f"{path}/{state}") for state in (wide_lines.TABLE, wide_lines.QUARANTINE))
        ids = [r.id for r in kept.unionByName(aside).select("id").collect()]
        assert sorted(ids) == sorted(r.id for r in tables[0].select("id").distinct().collect())
        assert aside.where("size(missing) = 0").isEmpty() and not aside.isEmpty()


def test_more_lines_go_to_more_tasks(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_export(spark, folder, t) for t in ("fact_order_detail", "fact_order_info", "dim_sku_info", "dim_province", "dim_region")]
    monkeypatch.setattr(wide_lines, "LINES_PER_TASK", 100)
    assert wide_lines.classified_lines(*tables).rdd.getNumPartitions() >= tables[0].count() / 100 > 20


def _cost(points, own):
    return sum(((points[own == s] - points[own == s].mean(0)) ** 2).sum() for s in np.unique(own))


def test_segments_of_few_buyers_are_the_cheapest_of_all_splits(spark):
    rng = np.random.default_rng(5)
    profiles = rng.normal(size=(8, 3))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(profiles)] + [(20, [0.0] * 3), (21, (2 * profiles[0]).tolist())]
    got = {r.user_id: r.segment for r in segments.segment_profiles(spark.createDataFrame(rows, "user_id long, profile array<double>"), 3).collect()}
    assert got[20] is None and got[21] == got[0]
    points = np.array([p / np.linalg.norm(p) for p in [*profiles, profiles[0]]])
    least = min(_cost(points, np.array([*split, split[0]])) for split in product(range(3), repeat=8))
    assert _cost(points, np.array([got[i] for i in [*range(8), 21]])) <= 1.1 * least + 1e-9
    assert segments.segment_profiles(spark.createDataFrame([], "user_id long, profile array<double>")).isEmpty()


def test_segments_cost_little_more_than_the_best_of_many_starts(spark, data_dir):
    fz = recommend.factorize_exports(spark, os.path.join(data_dir, "sf0.01"))
    rows = recommend.user_profiles(fz).join(segments.buyer_segments(fz), "user_id").where("segment is not null").collect()
    points, own = np.array([r.profile for r in rows]), np.array([r.segment for r in rows])
    points /= np.linalg.norm(points, axis=1)[:, None]
    rng, least = np.random.default_rng(1), np.inf
    for _ in range(100):
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            split = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[split == s].mean(0) if (split == s).any() else centres[s] for s in range(5)])
        least = min(least, _cost(points, split))
    assert _cost(points, own) <= 1.02 * least


def test_hit_rates_equal_brute_force_and_ignore_the_future(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_export(spark, folder, t) for t in ("fact_order_detail", "fact_order_info", "dim_sku_info")]
    past, future = evaluation.pairs_around(*tables)
    users = past.select("user_id").distinct()
    advised = {m: {tuple(r) for r in df.collect()} for m, df in evaluation.recommendations(past, users).items()}
    # The same recommendations come out when the table ends where the future begins.
    known = tables[1].where(F.col("create_time") < F.lit(evaluation.CUT).cast("timestamp_ntz"))
    alone, _ = evaluation.pairs_around(tables[0], known, tables[2])
    assert {m: {tuple(r) for r in df.collect()} for m, df in evaluation.recommendations(alone, users).items()} == advised
    before = {tuple(r) for r in past.collect()}
    later = {tuple(r) for r in future.collect()} - before
    buyers = {u for u, _ in before} & {u for u, _ in later}
    later = {p for p in later if p[0] in buyers}
    got = {r.method: (r.buyers, r.hit_rate) for r in evaluation.hit_rates(past, future).collect()}
    assert got == {m: (len(buyers), pytest.approx(len({u for u, s in a if (u, s) in later}) / len(buyers))) for m, a in advised.items()}
    none = evaluation.hit_rates(past, future.limit(0)).collect()
    assert sorted((r.method, r.buyers, r.hit_rate) for r in none) == [("popular", 0, None), ("svd", 0, None)]


def test_past_and_future_purchases_are_read_from_stored_pairs(spark, data_dir, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    for pairs in evaluation.pairs_around(*(read_export(spark, folder, t) for t in ("fact_order_detail", "fact_order_info", "dim_sku_info"))):
        pairs.explain()
        plan = capsys.readouterr().out
        assert "ExistingRDD" in plan and "parquet" not in plan and not pairs.isEmpty()


def test_chosen_users_get_the_rows_that_all_users_get(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    some = {tuple(r)[:3] for r in recommend.svd_recommend_for_users_job(spark, folder).collect()}
    every = {tuple(r)[:3] for r in recommend.svd_recommend_per_user_job(spark, folder).collect()}
    assert some and {r for r in every if r[0] in {u for u, *_ in some}} == some
