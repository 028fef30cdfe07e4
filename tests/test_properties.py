"""Property tests: the exact algorithms against brute force on random small inputs."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emporia.operators.aggregates import exact_median
from emporia.operators.indexing import dense_index
from emporia.plans.features import unbought_popular_skus

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

groups = st.one_of(st.none(), st.integers(0, 3))
values = st.one_of(st.none(), st.integers(-5, 30))


@FAST
@given(rows=st.lists(st.tuples(groups, values), min_size=1, max_size=60))
def test_exact_median_matches_statistics(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (float(statistics.median(vals)) if vals else None)


@FAST
@given(keys=st.lists(st.integers(-1000, 1000), min_size=1, max_size=80), parts=st.integers(1, 6))
def test_dense_index_is_an_order_preserving_bijection(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.i for r in dense_index(df, "k", "i", num_partitions=parts).collect()}
    assert got == {k: i for i, k in enumerate(sorted(set(keys)))}


@FAST
@given(pairs=st.sets(st.tuples(st.integers(0, 6), st.integers(0, 9)), min_size=1, max_size=40))
def test_unbought_popular_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(sorted(pairs), "user_id long, sku_id long")
    got = {tuple(r) for r in unbought_popular_skus(df).collect()}
    skus = sorted({s for _, s in pairs})
    buyers = {s: sum(1 for _, x in pairs if x == s) for s in skus}
    order = sorted(skus, key=lambda s: (-buyers[s], s))
    want = set()
    for u in {u for u, _ in pairs}:
        mine = {s for x, s in pairs if x == u}
        for rank, s in enumerate([s for s in order if s not in mine][:5], 1):
            want.add((u, rank, s, buyers[s]))
    assert got == want
