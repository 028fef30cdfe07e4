"""Small hand-built inputs whose answers are known by inspection."""

import datetime as dt

import numpy as np

from emporia.plans.features import index_pairs, user_one_hot
from emporia.plans.medians import province_region_median
from emporia.plans.products import stack_top_products
from emporia.plans import recommend

FACT_DDL = ("id BIGINT, order_id BIGINT, sku_id BIGINT, sku_name STRING, sku_num INT, "
            "order_price DECIMAL(16,2), final_total_amount DECIMAL(16,2), province_id INT, "
            "region_id INT, order_date TIMESTAMP_NTZ, create_time TIMESTAMP_NTZ, source_type STRING, "
            "etl_date STRING")


def test_top_products_tie_goes_to_smaller_id(spark):
    totals = spark.createDataFrame([(7, "a", 5, 10.0), (3, "b", 5, 10.0)],
                                   "sku_id long, sku_name string, quantity long, revenue double")
    rows = stack_top_products(totals, n=1).collect()
    assert len(rows) == 2
    assert {(r.topquantityid, r.toppriceid) for r in rows} == {(3, None), (None, 3)}


def _line(i, province, region, amount):
    t = dt.datetime(2020, 5, 1)
    return (i, i, 1, "s", 1, None, amount, province, region, t, t, "app", "20200501")


def test_province_and_region_medians(spark):
    from decimal import Decimal as D
    # Province 1 has 10 and 20, province 2 has 90, both carry region 2; a line of an
    # unknown province still counts towards its region.
    fact = spark.createDataFrame([_line(1, 1, 2, D("10")), _line(2, 1, 2, D("20")),
                                  _line(3, 2, 2, D("90")), _line(4, 99, 2, D("30"))], FACT_DDL)
    province = spark.createDataFrame([(1, "P1", 2, "a", "b", "20201227"), (2, "P2", 2, "a", "b", "20201227")],
                                     "id int, province_name string, region_id int, area_code string, "
                                     "iso_code string, etl_date string")
    region = spark.createDataFrame([(2, "R2", "20201227")], "id int, region_name string, etl_date string")
    out = {r.province_id: (r.provincemedian, r.regionmedian)
           for r in province_region_median(fact, province, region).collect()}
    assert out == {1: (15.0, 25.0), 2: (90.0, 25.0)}


def test_one_hot_rows(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 2), (1, 1), (0, 2)], "user_id long, sku_id long").distinct()
    rows = {r.user_id: (r.size, list(r.indices)) for r in user_one_hot(index_pairs(pairs)).collect()}
    assert rows == {0: (3, [0, 2]), 1: (3, [1])}


def test_buyer_of_every_sku_gets_no_recommendation(spark):
    rng = np.random.default_rng(5)
    pairs = {(u, s) for u in range(30) for s in range(12) if rng.random() < 0.35}
    pairs |= {(100, s) for s in range(12)}
    df = spark.createDataFrame(sorted(pairs), "user_id long, sku_id long")
    fz = recommend.factorize(df)
    users = {r.user_id for r in recommend.svd_recommend_per_user(fz).collect()}
    assert 100 not in users and len(users) > 0
