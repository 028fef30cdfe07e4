"""Windows over stored daily sketches against the amounts themselves."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.plans import daily_amounts as amounts
from emporia.session import fresh_dir
from emporia.sources.tables import TableSpec, read_table


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_estimates_are_amounts_of_the_window_within_one_percent(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    got = {(r.etl_date, r.region_id): r for r in amounts.region_amounts_nightly_job(spark, folder).collect()}
    rows = duckdb.sql(f"SELECT etl_date, region_id, CAST(final_total_amount AS DOUBLE) FROM read_parquet('{folder}/fact_order_detail.parquet')").fetchall()
    regions = duckdb.sql(f"SELECT id, region_name FROM read_parquet('{folder}/dim_region.parquet') QUALIFY etl_date = max(etl_date) OVER ()").fetchall()
    days = {d: i for i, d in enumerate(sorted({r[0] for r in rows}))}
    seen = 0
    for region, name in regions:
        load = np.array([days[d] for d, r, a in rows if r == region and a is not None])
        value = np.array([a for _, r, a in rows if r == region and a is not None])
        for day, at in days.items():
            window = value[(load <= at) & (load > at - 30)]
            if not len(window):
                continue
            row, seen = got[day, region], seen + 1
            assert (row.region_name, row.amounts) == (name, len(window))
            for estimate, q in ((row.median, 0.5), (row.p90, 0.9)):
                assert estimate in window
                assert (window <= estimate).sum() >= (q - 0.01) * len(window) and (window >= estimate).sum() >= (0.99 - q) * len(window)
    assert seen == len(got)


def test_large_windows_stay_within_one_percent_and_a_repeated_load_changes_nothing(spark):
    lines = spark.range(200_000).selectExpr("cast(id % 2 as int) as region_id", "cast(id * 7919 % 200000 as decimal(16, 2)) as final_total_amount",
                                            "cast(20200101 + id % 20 as string) as etl_date")
    region = spark.createDataFrame([(0, "north", "x"), (1, "south", "x")], "id int, region_name string, etl_date string")
    spec = TableSpec(fresh_dir(spark, "t-amounts"), schema=amounts.DAILY_DDL)
    for etl_date in [str(20200101 + i) for i in range(20)] + ["20200105"]:
        amounts.load_daily_amounts(lines, spec, etl_date)
    last = amounts.recent_amounts(read_table(spark, spec), region).where(F.col("etl_date") == "20200120").collect()
    assert sorted(r.amounts for r in last) == [100_000] * 2
    assert all(abs(r.median - 100_000) <= 2000 and abs(r.p90 - 180_000) <= 2000 for r in last)
