"""Hand-sized cases for the shared operators."""

import datetime as dt

from pyspark.sql import functions as F

from emporia.operators.aggregates import exact_median, high_water_mark
from emporia.operators.indexing import dense_index, ordinal
from emporia.operators.partitions import key_range, latest_partition
from emporia.operators.windows import latest_per_key, top_n
from emporia.operators.incremental import rows_after


def test_latest_per_key_null_lowest_and_tie_break(spark):
    df = spark.createDataFrame([(1, None, 0), (1, 5, 0), (1, 5, 1), (2, None, 0)], "k int, t int, src int")
    out = latest_per_key(df, ["k"], [F.col("t").desc_nulls_last(), F.col("src").desc()])
    assert sorted(map(tuple, out.collect())) == [(1, 5, 1), (2, None, 0)]


def test_exact_median_even_odd_and_all_null(spark):
    # Province 1 has 10 and 20, province 2 has 90; both lie in region 2.
    df = spark.createDataFrame([(1, 2, 10.0), (1, 2, 20.0), (2, 2, 90.0), (3, 2, None)],
                               "p int, r int, v double")
    by_p = {r.p: r.median for r in exact_median(df, ["p"], "v").collect()}
    assert by_p == {1: 15.0, 2: 90.0, 3: None}
    by_r = exact_median(df, ["r"], "v", rows_name="lines").collect()
    assert [(r.median, r.lines) for r in by_r] == [(20.0, 4)]


def test_exact_median_matches_numpy_with_repeats(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 50, size=501).astype(float)
    groups = rng.integers(0, 4, size=501)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in range(4):
        assert got[g] == float(np.median(vals[groups == g]))


def test_dense_index_orders_keys(spark):
    df = spark.createDataFrame([(30,), (10,), (20,), (10,), (None,)], "k long")
    out = {r.k: r.i for r in dense_index(df, "k", "i", num_partitions=3).collect()}
    assert out == {10: 0, 20: 1, 30: 2}


def test_ordinal_is_a_bijection_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"))
    out = ordinal(df, [F.col("x").desc()], "pos", num_partitions=7).collect()
    assert sorted((r.pos, r.x) for r in out) == [(i, 4999 - i) for i in range(5000)]


def test_latest_partition_and_key_range(spark):
    df = spark.createDataFrame([(1, "20201220"), (2, "20201227"), (16, "20201227"), (21, "20201227")],
                               "id int, etl_date string")
    assert sorted(r.id for r in latest_partition(df).collect()) == [2, 16, 21]
    assert [r.id for r in latest_partition(df, before="20201227").collect()] == [1]
    assert [r.id for r in key_range(latest_partition(df), "id", 15, 20).collect()] == [16]


def test_bookmark_is_first_non_null_not_greatest(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2020, 1, 1), t(2020, 5, 1)), (None, t(2020, 3, 1))],
                               "operate_time timestamp_ntz, create_time timestamp_ntz")
    assert high_water_mark(df, ["operate_time", "create_time"]).first()[0] == t(2020, 3, 1)


def test_rows_after_is_strict_and_falls_back_to_create_time(spark):
    t = dt.datetime
    rows = [(1, t(2020, 1, 1, 9), t(2020, 1, 1, 1)), (2, t(2020, 1, 1, 10), t(2020, 1, 1, 1)),
            (3, t(2020, 1, 1, 11), t(2020, 1, 1, 1)), (4, None, t(2020, 1, 1, 11))]
    df = spark.createDataFrame(rows, "id int, operate_time timestamp_ntz, create_time timestamp_ntz")
    kept = rows_after(df, ("operate_time", "create_time"), t(2020, 1, 1, 10))
    assert sorted(r.id for r in kept.collect()) == [3, 4]
    assert rows_after(df, ("operate_time", "create_time"), None).count() == 4


def test_top_n_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(7, 5), (3, 5), (9, 1)], "sku int, q int")
    out = top_n(df, [F.col("q").desc(), F.col("sku")], 1).collect()
    assert [(r.sku, r.sequence) for r in out] == [(3, 1)]


def test_median_of_groups_spread_over_partitions(spark):
    import numpy as np
    rng = np.random.default_rng(11)
    rows = []
    for i in range(3000):
        g = None if i % 17 == 0 else int(rng.integers(0, 3))
        v = None if i % 23 == 0 else float(rng.integers(0, 400))
        rows.append((g, v))
    rows += [(7, None), (7, None)]  # a group with no values at all
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.median, r.n) for r in exact_median(df, ["g"], "v", rows_name="n").collect()}
    for g in (None, 0, 1, 2):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (float(np.median(vals)), sum(k == g for k, _ in rows))
    assert got[7] == (None, 2)
