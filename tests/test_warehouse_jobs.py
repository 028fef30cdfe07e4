"""Loads, merges and the partition-replacing upsert on hand-sized tables."""

import datetime as dt
import os

from emporia.plans import repairs
from emporia.plans.dimensions import merge_dim_sku, merge_dim_user
from emporia.plans.ingest import run_ingest_users
from emporia.session import fresh_dir
from emporia.sources.schemas import DDL
from emporia.sources.sinks import upsert
from emporia.sources.tables import TableSpec, read_export, read_table
from emporia.sources.warehouse import Warehouse

T = dt.datetime


def _user(id_, op, cr, etl=None):
    row = (id_, "l", "n", "nm", "p", "e", "1", None, "F", cr, op)
    return row + ((etl,) if etl else ("1",))


def test_upsert_replaces_partition_and_is_idempotent(spark):
    spec = TableSpec(fresh_dir(spark, "t-upsert"), ("id",), ("v",), ("etl_date",), "id int, v int, etl_date string")
    first = spark.createDataFrame([(1, 1, "d1"), (1, 2, "d1"), (2, 5, "d2")], "id int, v int, etl_date string")
    upsert(spark, first, spec)
    upsert(spark, first, spec)
    assert sorted(map(tuple, read_table(spark, spec).collect())) == [(1, 2, "d1"), (2, 5, "d2")]
    # The same key under two partitions stays once in each.
    upsert(spark, spark.createDataFrame([(1, 9, "d2")], "id int, v int, etl_date string"), spec, merge=True)
    assert sorted(map(tuple, read_table(spark, spec).collect())) == [(1, 2, "d1"), (1, 9, "d2"), (2, 5, "d2")]


def test_upsert_keep_newer_keeps_larger_stored_value(spark):
    spec = TableSpec(fresh_dir(spark, "t-keep"), ("id",), ("n",), ("p",), "id int, n int, p int")
    upsert(spark, spark.createDataFrame([(1, 5, 0), (2, 1, 0)], "id int, n int, p int"), spec)
    upsert(spark, spark.createDataFrame([(1, 3, 0), (2, 4, 0), (3, 1, 0)], "id int, n int, p int"), spec,
           merge=True, keep_newer=True)
    assert sorted(map(tuple, read_table(spark, spec).collect())) == [(1, 5, 0), (2, 4, 0), (3, 1, 0)]


def test_ingest_users_mark_backfill_and_rerun(spark):
    wh = Warehouse(spark, fresh_dir(spark, "t-ingest"))
    stored = spark.createDataFrame([_user(1, T(2020, 1, 1, 10), T(2020, 1, 1), "20200101")],
                                   DDL["ods_user_info"])
    stored.write.partitionBy("etl_date").parquet(wh.path("ods_user_info"))
    source_rows = [_user(2, T(2020, 1, 1, 9), T(2020, 1, 1)), _user(3, T(2020, 1, 1, 10), T(2020, 1, 1)),
                   _user(4, T(2020, 1, 1, 11), T(2020, 1, 1)), _user(5, None, T(2020, 1, 1, 11))]
    source = spark.createDataFrame(source_rows, DDL["user_info"])
    for _ in range(2):
        out = run_ingest_users(wh, source, "20200102").collect()
        assert sorted((r.id, r.operate_time) for r in out) == [(4, T(2020, 1, 1, 11)), (5, T(2020, 1, 1, 11))]
    # Older partitions read the new status column as NULL.
    older = [r for r in wh.read("ods_user_info").collect() if r.etl_date == "20200101"]
    assert older[0].status is None


def test_ingest_into_missing_table_loads_everything(spark):
    wh = Warehouse(spark, fresh_dir(spark, "t-first"))
    source = spark.createDataFrame([_user(1, None, T(2020, 1, 1)), _user(2, T(2020, 2, 1), T(2020, 1, 1))],
                                   DDL["user_info"])
    out = run_ingest_users(wh, source, "20200102").collect()
    assert sorted((r.id, r.operate_time) for r in out) == [(1, T(2020, 1, 1)), (2, T(2020, 2, 1))]


def _dim_user(id_, op, ins, etl):
    return (id_, "l", "n", "nm", "p", "e", "1", None, "F", T(2019, 1, 1), op, etl, "u0", ins, "u0", ins)


def test_merge_user_audit_rules(spark):
    now = "2020-12-29 01:00:00"
    t0 = T(2020, 1, 1)
    dim = spark.createDataFrame([_dim_user(1, T(2020, 6, 1), t0, "20201227"),
                                 _dim_user(2, T(2020, 6, 1), t0, "20201227"),
                                 _dim_user(3, T(2020, 6, 1), t0, "20201227")], DDL["dim_user_info"])
    ods_rows = [_user(2, T(2020, 12, 28), T(2019, 1, 1), "20201228"),
                _user(3, T(2020, 6, 1), T(2019, 1, 1), "20201228"),
                _user(4, T(2020, 12, 28), T(2019, 1, 1), "20201228")]
    ods = spark.createDataFrame([r[:11] + (r[11],) for r in ods_rows], DDL["ods_user_info"])
    out = {r.id: r for r in merge_dim_user(ods, dim, "20201228", now).collect()}
    n = T(2020, 12, 29, 1)
    assert out[1].dwd_insert_time == t0 and out[1].dwd_modify_time == n  # only in snapshot
    assert out[2].dwd_insert_time == n  # updated key loses its insert time
    assert out[3].dwd_insert_time == n  # a tie goes to the ODS row
    assert out[4].dwd_insert_time == n and out[4].etl_date == "20201228"
    kept = {r.id: r for r in merge_dim_user(ods, dim, "20201228", now, keep_insert_time=True).collect()}
    assert kept[2].dwd_insert_time == t0 and kept[4].dwd_insert_time == n


def test_merge_sku_keeps_audit_times(spark):
    t0 = T(2020, 1, 1)
    sku = (7, 1, None, "s", "d", None, 1, 1, "i", 1, T(2019, 1, 1), None)
    dim = spark.createDataFrame([sku + ("20201227", "u0", t0, "u0", t0)], DDL["dim_sku_info"])
    ods = spark.createDataFrame([(8,) + sku[1:] + ("20201228",)], DDL["ods_sku_info"])
    out = {r.id: r for r in merge_dim_sku(ods, dim, "20201228", "2020-12-29 01:00:00").collect()}
    assert out[7].dwd_modify_time == t0 and out[7].dwd_insert_time == t0
    assert out[8].dwd_modify_time == T(2020, 12, 29, 1)


def test_rerun_after_interrupted_load_leaves_one_clean_partition(spark):
    wh = Warehouse(spark, fresh_dir(spark, "t-crash"))
    stored = spark.createDataFrame([_user(1, T(2020, 1, 1, 10), T(2020, 1, 1), "20200101")],
                                   DDL["ods_user_info"])
    stored.write.partitionBy("etl_date").parquet(wh.path("ods_user_info"))
    # Made-up leftovers of a stopped run: a stale version and a row the clean run skips,
    # written into the target partition, plus an uncommitted staging folder.
    leftovers = spark.createDataFrame([_user(4, T(2020, 1, 1, 10, 30), T(2020, 1, 1), "20200102"),
                                       _user(9, T(2019, 1, 1), T(2019, 1, 1), "20200102")],
                                      DDL["ods_user_info"])
    leftovers.write.mode("append").partitionBy("etl_date").parquet(wh.path("ods_user_info"))
    leftovers.write.parquet(wh.path("ods_user_info") + "/.spark-staging-stopped")
    source = spark.createDataFrame([_user(4, T(2020, 1, 1, 11), T(2020, 1, 1)),
                                    _user(9, T(2019, 1, 1), T(2019, 1, 1))], DDL["user_info"])
    out = run_ingest_users(wh, source, "20200102").collect()
    assert sorted((r.id, r.operate_time) for r in out) == [(4, T(2020, 1, 1, 11))]
    assert wh.read("ods_user_info").count() == 2


def test_merge_ignores_partial_snapshot_of_its_own_day(spark):
    from emporia.plans.dimensions import run_merge_dim_user
    wh = Warehouse(spark, fresh_dir(spark, "t-crash-dim"))
    t0 = T(2020, 1, 1)
    dim = spark.createDataFrame([_dim_user(1, T(2020, 6, 1), t0, "20201227"),
                                 _dim_user(2, T(2020, 6, 1), t0, "20201227"),
                                 _dim_user(2, T(2020, 7, 1), t0, "20201228")], DDL["dim_user_info"])
    dim.write.partitionBy("etl_date").parquet(wh.path("dim_user_info"))
    ods = spark.createDataFrame([_user(3, T(2020, 12, 28), T(2019, 1, 1), "20201228")],
                                DDL["ods_user_info"])
    ods.write.partitionBy("etl_date").parquet(wh.path("ods_user_info"))
    for _ in range(2):
        out = run_merge_dim_user(wh, "20201228", "2020-12-29 01:00:00").collect()
        assert sorted((r.id, r.operate_time) for r in out) == [(1, T(2020, 6, 1)), (2, T(2020, 6, 1)),
                                                               (3, T(2020, 12, 28))]
    assert [r.id for r in wh.read("dim_user_info").collect() if r.etl_date == "20201227"] in ([1, 2], [2, 1])


def test_merge_upsert_with_null_keys_keeps_one_row_per_key(spark):
    spec = TableSpec(fresh_dir(spark, "t-null-keys"), ("sku_id", "sku_name"), (), ("bucket",),
                     "sku_id BIGINT, sku_name STRING, quantity BIGINT, bucket INT")
    ddl = "sku_id long, sku_name string, quantity long, bucket int"
    upsert(spark, spark.createDataFrame([(7, None, 1, 0), (7, "a", 2, 0), (8, "b", 3, 0)], ddl), spec, merge=True)
    upsert(spark, spark.createDataFrame([(7, None, 5, 0), (9, None, 1, 0)], ddl), spec, merge=True)
    rows = sorted(map(tuple, read_table(spark, spec).collect()), key=str)
    assert rows == sorted([(7, None, 5, 0), (7, "a", 2, 0), (8, "b", 3, 0), (9, None, 1, 0)], key=str)


def test_summary_refresh_is_idempotent_per_load_day(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from emporia.plans.consumption import province_month_consumption, refresh_summary
    from emporia.sources.tables import read_export
    folder = os.path.join(data_dir, "sf0.001")
    fact = read_export(spark, folder, "fact_order_detail")
    province, region = read_export(spark, folder, "dim_province"), read_export(spark, folder, "dim_region")
    wh = Warehouse(spark, fresh_dir(spark, "t-refresh"))
    refresh_summary(wh, fact.filter(F.col("etl_date") <= "20201228"), province, region, "20201228")
    upto = fact.filter(F.col("etl_date") <= "20201230")
    for day in ("20201229", "20201230", "20201230"):
        got = refresh_summary(wh, upto, province, region, day).collect()
    want = province_month_consumption(upto, province, region).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_refresh_catches_up_after_skipped_nights_and_a_stopped_first_build(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from emporia.plans.consumption import LOAD_TOTALS_TABLE, province_month_consumption, refresh_summary
    from emporia.sources.tables import read_export
    folder = os.path.join(data_dir, "sf0.001")
    fact = read_export(spark, folder, "fact_order_detail")
    province, region = read_export(spark, folder, "dim_province"), read_export(spark, folder, "dim_region")
    wh = Warehouse(spark, fresh_dir(spark, "t-refresh-skipped"))
    # Made up: what a first build leaves that stopped before its commit.
    spark.range(3).write.parquet(wh.path(LOAD_TOTALS_TABLE) + "/_temporary/0")
    refresh_summary(wh, fact.filter(F.col("etl_date") <= "20201226"), province, region, "20201226")
    got = refresh_summary(wh, fact, province, region, "20201230").collect()
    want = province_month_consumption(fact, province, region).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_a_rerun_that_loads_nothing_empties_the_partition(spark):
    wh = Warehouse(spark, fresh_dir(spark, "t-empty-load"))
    stored = spark.createDataFrame([_user(1, T(2020, 1, 1, 10), T(2020, 1, 1), "20200101")], DDL["ods_user_info"])
    stored.write.partitionBy("etl_date").parquet(wh.path("ods_user_info"))
    changed = spark.createDataFrame([_user(2, T(2020, 1, 2), T(2020, 1, 1))], DDL["user_info"])
    assert run_ingest_users(wh, changed, "20200102").count() == 1
    assert run_ingest_users(wh, changed.limit(0), "20200102").count() == 0
    assert wh.read("ods_user_info").count() == 1


def test_refresh_drops_totals_of_a_load_day_that_emptied(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from emporia.plans.consumption import province_month_consumption, refresh_summary
    from emporia.sources.tables import read_export
    folder = os.path.join(data_dir, "sf0.001")
    fact = read_export(spark, folder, "fact_order_detail")
    province, region = read_export(spark, folder, "dim_province"), read_export(spark, folder, "dim_region")
    last = fact.agg(F.max("etl_date")).first()[0]
    wh = Warehouse(spark, fresh_dir(spark, "t-refresh-empty"))
    refresh_summary(wh, fact, province, region, last)
    without_last = fact.filter(F.col("etl_date") != last)
    got = refresh_summary(wh, without_last, province, region, last).collect()
    want = province_month_consumption(without_last, province, region).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_repair_finds_nothing_the_second_time_and_keeps_other_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    wh = Warehouse(spark, fresh_dir(spark, "t-repair")).load_exports(folder, ["ods_user_info", "ods_sku_info"])
    sources = {name: read_export(spark, folder, name) for name in ("user_info", "sku_info")}
    before = {t: set(wh.read(t).collect()) for t in ("ods_user_info", "ods_sku_info")}
    found = repairs.repair_missed_changes(wh, sources, "20201231", "2021-01-01 01:00:00").collect()
    assert {r.table_name for r in found} == set(sources)
    after = {t: set(wh.read(t).collect()) for t in before}
    for source in sources:
        ids = {r.id for r in found if r.table_name == source}
        ods, dim = f"ods_{source}", f"dim_{source}"
        assert after[ods] >= {r for r in before[ods] if r.etl_date != "20201231" or r.id not in ids}
        assert {r.id for r in after[ods] - before[ods]} == ids
        snapshot = wh.read(dim).collect()
        assert sorted(r.id for r in snapshot) == sorted({r.id for r in after[ods]})
        newest = {}
        for r in after[ods]:
            newest[r.id] = max(newest.get(r.id, r.create_time), r.operate_time or r.create_time)
        assert {r.id: r.operate_time or r.create_time for r in snapshot} == newest
    assert repairs.repair_missed_changes(wh, sources, "20201231", "2021-01-01 01:00:00").isEmpty()
    assert {t: set(wh.read(t).collect()) for t in before} == after
