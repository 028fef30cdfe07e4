"""The user history's law for every day, however it was built, and partitions attached where they lie."""

import os
import random

import pytest

from emporia.plans.history import extend_user_history, history_table, rebuild_user_history
from emporia.session import fresh_dir
from emporia.sources.schemas import DDL
from emporia.sources.sinks import attach_partition, register_table, replace_partition
from emporia.sources.tables import TableSpec, read_table

DAYS = [f"202012{d}" for d in range(20, 26)]


@pytest.fixture(scope="module")
def ods(spark):
    """Made-up users: some rows arrive late, some have no change time of their own."""
    rng, rows = random.Random(11), []
    for user in range(40):
        for day in DAYS:
            if rng.random() < 0.5:
                hour = rng.choice(range(8))
                rows.append((user, f"name {day}", f"2020-12-01 0{rng.choice([0, hour])}:00:00", rng.choice([None, f"2020-12-01 0{hour}:00:00"]), day))
    columns = "id long, name string, create_time string, operate_time string, etl_date string"
    table = spark.createDataFrame(rows, columns)
    return spark.createDataFrame([], DDL["ods_user_info"]).unionByName(
        table.withColumn("create_time", table.create_time.cast("timestamp_ntz"))
             .withColumn("operate_time", table.operate_time.cast("timestamp_ntz")), allowMissingColumns=True)


def _rows(spark, spec):
    return sorted(map(str, read_table(spark, spec).collect()))


def test_every_day_sees_each_users_newest_version(spark, ods):
    spec = history_table(fresh_dir(spark, "t-history"))
    rebuild_user_history(ods, spec)
    history = read_table(spark, spec).collect()
    loaded = [(r.id, r.operate_time or r.create_time, r.etl_date) for r in ods.collect()]
    for day in DAYS:
        want = {}
        for user, time, etl_date in loaded:
            if etl_date <= day:
                want[user] = max(want.get(user, (time, etl_date)), (time, etl_date))
        got = [(r.id, (r.operate_time, r.valid_from)) for r in history if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
        assert sorted(got) == sorted(want.items())


def test_nightly_runs_repeats_and_stopped_runs_equal_a_rebuild(spark, ods):
    whole, nightly = (history_table(fresh_dir(spark, "t-history")) for _ in range(2))
    rebuild_user_history(ods, whole)
    rebuild_user_history(ods.where("etl_date <= '20201221'"), nightly)
    for day in DAYS[2:]:
        open_before = read_table(spark, nightly).where("valid_to is null").checkpoint() if day == DAYS[4] else None
        extend_user_history(spark, ods, nightly, day)
        if day == DAYS[3]:
            extend_user_history(spark, ods, nightly, day)
        if open_before is not None:
            # As if the run had stopped after writing the versions it ended.
            replace_partition(open_before, nightly, "__HIVE_DEFAULT_PARTITION__")
            extend_user_history(spark, ods, nightly, day)
    assert _rows(spark, nightly) == _rows(spark, whole)


def test_a_partition_is_attached_where_it_lies(spark):
    root = fresh_dir(spark, "t-attach")
    spec = TableSpec(f"{root}/table", schema="id BIGINT, etl_date STRING")
    spark.range(3).selectExpr("id", "'20200101' as etl_date").write.partitionBy("etl_date").parquet(spec.path)
    for place in ("here", "there"):
        spark.range(5).write.parquet(f"{root}/{place}")
    register_table(spark, "t_attached", spec)
    try:
        before = sorted(os.walk(root))
        for _ in range(2):
            attach_partition(spark, "t_attached", "etl_date", "20200102", f"{root}/here")
            counts = {r.etl_date: r["count"] for r in spark.table("t_attached").groupBy("etl_date").count().collect()}
            assert counts == {"20200101": 3, "20200102": 5}
        with pytest.raises(ValueError):
            attach_partition(spark, "t_attached", "etl_date", "20200102", f"{root}/there")
        register_table(spark, "t_attached", spec)  # looking for partitions in the table's folder keeps the attached one
        assert spark.table("t_attached").count() == 8
        assert sorted(os.walk(root)) == before
    finally:
        spark.sql("DROP TABLE t_attached")
