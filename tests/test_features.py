"""Pair features: text order, one-hot encoding and the unbought ranking against brute force."""

import random

from emporia.plans.features import (sku_one_hot_encode, sku_string_index, unbought_popular_skus,
                                    user_purchase_baskets)


def test_string_index_is_code_point_order(spark):
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 10)], "user_id long, sku_id long")
    out = {r.sku_id: r.sku_index for r in sku_string_index(pairs).collect()}
    assert out == {"1": 0, "10": 1, "2": 2}
    enc = {r.sku_id: (r.size, list(r.indices)) for r in sku_one_hot_encode(pairs).collect()}
    assert enc == {"1": (2, [0]), "10": (2, [1]), "2": (2, [])}


def test_baskets_are_sorted_and_distinct(spark):
    pairs = spark.createDataFrame([(1, 30), (1, 10), (2, 5)], "user_id long, sku_id long")
    out = {r.user_id: (list(r.skus), r.n_skus) for r in user_purchase_baskets(pairs).collect()}
    assert out == {1: ([10, 30], 2), 2: ([5], 1)}


def _brute_unbought(pairs, n=5):
    skus = sorted({s for _, s in pairs})
    buyers = {s: sum(1 for _, x in pairs if x == s) for s in skus}
    order = sorted(skus, key=lambda s: (-buyers[s], s))
    out = set()
    for u in {u for u, _ in pairs}:
        mine = {s for x, s in pairs if x == u}
        for rank, s in enumerate([s for s in order if s not in mine][:n], 1):
            out.add((u, rank, s, buyers[s]))
    return out


def test_unbought_popular_matches_brute_force(spark):
    rng = random.Random(3)
    pairs = {(u, s) for u in range(40) for s in range(25) if rng.random() < 0.3}
    pairs |= {(99, s) for s in range(25)}  # a user who bought every SKU gets no rows
    pairs |= {(98, 0)}
    df = spark.createDataFrame(sorted(pairs), "user_id long, sku_id long")
    got = {tuple(r) for r in unbought_popular_skus(df).collect()}
    assert got == _brute_unbought(sorted(pairs))
    assert not any(r[0] == 99 for r in got)


def test_assembled_features_are_one_hot_without_last(spark):
    from emporia.plans.features import user_sku_assemble
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 10)], "user_id long, sku_id long")
    got = {(r.user_id, r.sku_id): r.features for r in user_sku_assemble(pairs).collect()}
    assert {k: list(v.toArray()) for k, v in got.items()} == {
        (1, "1"): [1.0, 0.0], (2, "10"): [0.0, 1.0], (1, "2"): [0.0, 0.0]}
