"""SVD jobs against NumPy on the smallest export: singular values, factors and rankings."""

import os
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from emporia.plans import recommend as r


@pytest.fixture(scope="module")
def fz(spark, data_dir):
    return r.factorize_exports(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def dense(fz):
    pairs = fz.indexed.toPandas()
    users = np.sort(pairs.user_id.unique())
    row = {u: i for i, u in enumerate(users)}
    a = np.zeros((len(users), pairs.sku_index.max() + 1))
    a[pairs.user_id.map(row), pairs.sku_index] = 1.0
    skus = pairs.drop_duplicates("sku_index").sort_values("sku_index").sku_id.to_numpy()
    return a, skus, users


def test_singular_values_and_factors(fz, dense):
    a, _, _ = dense
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    assert np.allclose(fz.singular_values, s[:5], rtol=1e-6)
    v = vt[:5].T
    v *= np.sign(v[np.argmax(np.abs(v), axis=0), range(5)])
    assert np.allclose(fz.v, v, atol=1e-6)


def test_global_recommendation(fz, dense):
    a, skus, _ = dense
    v = fz.v
    p = a @ v
    with np.errstate(invalid="ignore", divide="ignore"):
        c = (p @ v.T) / np.outer(np.linalg.norm(p, axis=1), np.linalg.norm(v, axis=1))
    score = np.nansum(c, axis=0) / a.shape[0]
    order = sorted(range(len(skus)), key=lambda j: (-round(score[j], 9), skus[j]))[:5]
    got = r.svd_recommend(fz).orderBy("rank").collect()
    assert [row.sku_id for row in got] == [skus[j] for j in order]
    assert np.allclose([row.score for row in got], [score[j] for j in order], rtol=1e-6)


def test_per_user_recommendation(fz, dense):
    a, skus, users = dense
    w = fz.v / np.linalg.norm(fz.v, axis=1)[:, None]
    got = {}
    for row in r.svd_recommend_per_user(fz).collect():
        got.setdefault(row.user_id, []).append((row.rank, row.sku_id))
    for u in range(a.shape[0]):
        bought = np.flatnonzero(a[u])
        score = (w[bought].sum(0) @ w.T) / len(bought)
        cand = sorted((j for j in range(a.shape[1]) if a[u, j] == 0),
                      key=lambda j: (-round(score[j], 9), skus[j]))[:5]
        assert sorted(got.get(users[u], [])) == [(k + 1, skus[j]) for k, j in enumerate(cand)]


def test_item_similarity(fz, dense):
    _, skus, _ = dense
    w = fz.v / np.linalg.norm(fz.v, axis=1)[:, None]
    sim = w @ w.T
    got = {}
    for row in r.item_similarity_top_n(fz).collect():
        got.setdefault(row.sku_id, []).append((row.rank, row.similar_sku_id))
    for j in range(len(skus)):
        cand = sorted((i for i in range(len(skus)) if i != j), key=lambda i: (-round(sim[j, i], 9), skus[i]))
        assert sorted(got[skus[j]]) == [(k + 1, skus[i]) for k, i in enumerate(cand[:5])]


def test_profiles_and_singular_value_rows(fz, dense):
    a, _, users = dense
    p = a @ fz.v
    got = {row.user_id: row.profile for row in r.user_profiles(fz).collect()}
    assert len(got) == a.shape[0]
    for u in range(a.shape[0]):
        assert np.allclose(got[users[u]], p[u], atol=1e-9)
    rows = r.singular_values(fz).orderBy("position").collect()
    assert [row.position for row in rows] == [1, 2, 3, 4, 5]
    assert all(x.singular_value >= y.singular_value for x, y in zip(rows, rows[1:]))


def test_rank_deficient_matrix_pads_zeros(spark):
    pairs = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "user_id long, sku_id long")
    fz = r.factorize(pairs)
    assert np.allclose(fz.singular_values, [np.sqrt(2), 1.0, 0.0, 0.0, 0.0])


def test_block_and_spread_paths_match_single_block(fz, monkeypatch):
    base = sorted(map(tuple, r.svd_recommend_per_user(fz).collect()))
    sim = sorted(map(tuple, r.item_similarity_top_n(fz).collect()))
    monkeypatch.setattr(r, "MAX_BROADCAST_ITEMS", 7)
    monkeypatch.setattr(r, "CELLS_PER_TASK", 500)
    assert sorted(map(tuple, r.svd_recommend_per_user(fz).collect())) == base
    assert sorted(map(tuple, r.item_similarity_top_n(fz).collect())) == sim


def test_no_purchases_gives_empty_results(spark):
    pairs = spark.createDataFrame([], "user_id long, sku_id long")
    fz = r.factorize(pairs)
    assert fz.singular_values == [0.0] * 5
    assert r.svd_recommend(fz).count() == 0
    assert r.svd_recommend_per_user(fz).count() == 0
    assert r.item_similarity_top_n(fz).count() == 0


def test_scorer_breaks_exact_ties_by_smaller_index(spark):
    # Items 1..6 share one direction, item 0 points elsewhere, item 7 is a zero vector.
    v = np.array([[0.0, 1.0]] + [[1.0, 0.0]] * 6 + [[0.0, 0.0]])
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1.0, [3]), (2, [0.0, 1.0], 1.0, [])],
                                 "row_id long, s array<double>, c double, excluded array<long>")
    got = {}
    for row in r.top_items(rows, v, 5).collect():
        got.setdefault(row.row_id, []).append((row.rank, row.sku_index))
    assert sorted(got[1]) == [(1, 1), (2, 2), (3, 4), (4, 5), (5, 6)]
    assert sorted(got[2]) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_skus_of_otherwise_inactive_buyers_have_zero_factors_and_no_rows(spark):
    """Two separate groups of purchases: with rank 1 the smaller group's factors are zero."""
    for items in (6, 120):  # the solver works on one machine below 100 columns and on the cluster above
        pairs = [(u, i) for u in range(8) for i in range(items)] + [(100, 900), (101, 901)]
        fz = r.factorize(spark.createDataFrame(pairs, "user_id long, sku_id long"), k=1)
        lonely = {row.sku_id: row.factors for row in fz.factors.collect() if row.sku_id >= 900}
        assert lonely == {900: [0.0], 901: [0.0]}
        similar = r.item_similarity_top_n(fz).collect()
        assert similar and not {row.sku_id for row in similar} & {900, 901}
        assert not {row.similar_sku_id for row in similar} & {900, 901}
        users = spark.createDataFrame([(0,), (100,)], "user_id long")
        assert not {row.user_id for row in r.svd_recommend_per_user(fz, users=users).collect()} - {0}


@pytest.mark.parametrize("directions", [4000, 40])
def test_search_finds_the_best_of_all_items_and_scores_few(directions):
    """With 40 directions, a hundred items tie for every place."""
    rng = np.random.default_rng(3)
    w = rng.normal(size=(directions, 3))[rng.permutation(4000) % directions]
    w /= np.linalg.norm(w, axis=1)[:, None]
    w[::50] = 0
    bought = [rng.choice(4000, rng.integers(1, 30), replace=False) for _ in range(200)]
    rows = pd.DataFrame({"row_id": range(200), "s": [w[b].sum(0) for b in bought], "c": [float(len(b)) for b in bought], "excluded": bought})
    cells, scored = r._cells(w, 0), []

    class Counted:
        def __getitem__(self, at, vectors=cells["vectors"]):
            scored.append(at.size * vectors.shape[-1])
            return vectors[at]

    found = pd.concat(r._top_searcher(SimpleNamespace(value=cells | {"vectors": Counted()}), 0, 5, 100_000)(iter([rows])))
    for u, b in enumerate(bought):
        score = w @ w[b].sum(0) / len(b)
        best = [j for j in np.lexsort((np.arange(4000), -np.round(score, 9))) if w[j].any() and j not in b][:5]
        own = found[found.row_id == u].sort_values("rank")
        assert own.sku_index.tolist() == best and np.allclose(own.score, score[best])
    assert sum(scored) < 200 * 4000 / 4
