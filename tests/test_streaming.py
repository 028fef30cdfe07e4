"""The current-state stream: out-of-order files must give the newest version per user."""

import datetime as dt

from emporia.session import fresh_dir
from emporia.sources.schemas import DDL
from emporia.streaming.current_state import read_current_state, stream_user_current_state

T = dt.datetime


def _row(id_, op, etl):
    return (id_, "l", "n", "nm", "p", "e", "1", None, "F", T(2019, 1, 1), op, etl)


def test_late_versions_do_not_replace_newer(spark):
    root = fresh_dir(spark, "t-stream")
    rows = [_row(1, T(2020, 1, 1), "20200101"), _row(1, T(2020, 3, 1), "20200103"),
            _row(2, None, "20200101"), _row(2, T(2020, 2, 1), "20200102"),
            _row(3, T(2020, 5, 1), "20200102"), _row(3, T(2020, 5, 1), "20200103")]
    spark.createDataFrame(rows, DDL["ods_user_info"]).write.partitionBy("etl_date").parquet(f"{root}/ods")
    # Newest files first, one per batch: older versions arrive after newer ones.
    stream_user_current_state(spark, f"{root}/ods", f"{root}/state", f"{root}/ck")
    got = {r.id: (r.operate_time, r.etl_date) for r in read_current_state(spark, f"{root}/state").collect()}
    assert got == {1: (T(2020, 3, 1), "20200103"), 2: (T(2020, 2, 1), "20200102"),
                   3: (T(2020, 5, 1), "20200103")}
    # A restart over the same checkpoint finds nothing new and changes nothing.
    stream_user_current_state(spark, f"{root}/ods", f"{root}/state", f"{root}/ck")
    assert read_current_state(spark, f"{root}/state").count() == 3


def test_running_totals_survive_restarts_without_double_counting(spark):
    from decimal import Decimal as D

    from emporia.streaming.batches import newest_rows
    from emporia.streaming.order_lines import MONTH_KEYS, MONTH_TOTALS_DDL, stream_province_month_totals

    root = fresh_dir(spark, "t-stream-restart")
    ddl = DDL["fact_order_detail"]

    def line(i, province, month, amount):
        t = T(2020, month, 3)
        return (i, i, 1, "s", 1, None, D(amount), province, 1, t, t, "app", f"2020{month:02d}03")

    province = spark.createDataFrame([(1, "P1", 1, "a", "b", "20201227"), (2, "P2", 1, "a", "b", "20201227")],
                                     DDL["dim_province"])
    region = spark.createDataFrame([(1, "R1", "20201227")], DDL["dim_region"])
    first = [line(1, 1, 1, "10.00"), line(2, 1, 1, "5.50"), line(3, 2, 2, "1.00")]
    later = [line(4, 1, 1, "4.50"), line(5, 2, 2, "2.00"), line(5, 2, 2, "2.00")]  # a repeated row counts twice
    spark.createDataFrame(first, ddl).write.parquet(f"{root}/landing/a")
    table, ckpt = f"{root}/totals", f"{root}/ckpt"
    stream_province_month_totals(spark, f"{root}/landing/*", province, region, table, ckpt)
    spark.createDataFrame(later, ddl).write.parquet(f"{root}/landing/b")
    for _ in range(2):  # a restart after new files, then one with nothing new
        stream_province_month_totals(spark, f"{root}/landing/*", province, region, table, ckpt)
        got = {(r.month, r.province_id): (r.amount, r.total_count)
               for r in newest_rows(spark, table, MONTH_TOTALS_DDL, MONTH_KEYS).collect()}
        assert got == {(1, 1): (D("20.00"), 3), (2, 2): (D("5.00"), 3)}


def test_a_batch_that_failed_part_way_is_replaced_by_its_replay(spark):
    from emporia.streaming.batches import newest_rows, write_batch

    path, ddl = fresh_dir(spark, "t-batches"), "id INT, total INT"
    write_batch(spark.createDataFrame([(1, 10), (2, 20)], ddl), path, 0)
    # Made up: the first attempt at batch 1 got only one of its two rows written.
    write_batch(spark.createDataFrame([(1, 15)], ddl), path, 1)
    write_batch(spark.createDataFrame([(1, 15), (3, 30)], ddl), path, 1)
    assert {tuple(r) for r in newest_rows(spark, path, ddl, ["id"]).collect()} == {(1, 15), (2, 20), (3, 30)}
