"""Readers, sinks and small column functions."""

import datetime as dt

from pyspark.sql import functions as F

from emporia.functions.dates import default_etl_date, in_year
from emporia.functions.keys import stable_uuid, with_uuid
from emporia.functions.vectors import cosine
from emporia.operators.audit import audit
from emporia.operators.joins import with_dimension
from emporia.session import fresh_dir
from emporia.sources.sinks import register_table, write_text
from emporia.sources.tables import TableSpec, query, read_csv, read_table


def test_default_etl_date_is_yesterday():
    assert default_etl_date(dt.date(2021, 3, 1)) == "20210228"


def test_query_over_named_frames(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    out = query(spark, "SELECT v FROM a WHERE id = 2", a=a).collect()
    assert [r.v for r in out] == ["y"]


def test_csv_round_trip_with_declared_schema(spark):
    path = fresh_dir(spark, "t-csv")
    spark.createDataFrame([(10, 3)], "user_id long, sku_id long").write.option("header", "true").csv(path)
    as_text = read_csv(spark, path)
    assert dict(as_text.dtypes) == {"user_id": "string", "sku_id": "string"}
    typed = read_csv(spark, path, "user_id BIGINT, sku_id BIGINT")
    assert typed.collect()[0].sku_id == 3


def test_text_sink_refuses_an_existing_folder(spark):
    path = fresh_dir(spark, "t-text")
    df = spark.createDataFrame([("1:2",), ("3:4",)], "value string")
    write_text(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["1:2", "3:4"]
    try:
        write_text(df, path)
        raise AssertionError("expected the second write to fail")
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)


def test_register_table_lists_partitions_as_strings(spark):
    path = fresh_dir(spark, "t-register")
    spark.createDataFrame([(1, "20201225"), (2, "20201226")], "id bigint, etl_date string") \
        .write.partitionBy("etl_date").parquet(path)
    spec = TableSpec(path, ("id",), (), ("etl_date",), "id BIGINT, etl_date STRING")
    shown = sorted(r[0] for r in register_table(spark, "t_registered", spec).collect())
    assert shown == ["etl_date=20201225", "etl_date=20201226"]
    assert read_table(spark, spec).schema["etl_date"].dataType.simpleString() == "string"


def test_read_missing_table_is_empty(spark):
    spec = TableSpec(fresh_dir(spark, "t-missing"), schema="id BIGINT, etl_date STRING")
    assert read_table(spark, spec).count() == 0


def test_cosine_null_for_zero_vector(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 1.0])],
                               "a array<double>, b array<double>")
    got = [r.c for r in df.select(cosine(F.col("a"), F.col("b")).alias("c")).collect()]
    assert round(got[0], 4) == 0.7071 and got[1] is None


def test_stable_uuid_shape_and_reruns(spark):
    df = spark.createDataFrame([(2020, 1, 5, 3), (2020, 1, 5, 4)], "year int, month int, p int, r int")
    a = [r.u for r in df.select(stable_uuid(["year", "month", "p", "r"]).alias("u")).collect()]
    b = [r.uuid for r in with_uuid(df, ["year", "month", "p", "r"]).collect()]
    assert a == b and len(set(a)) == 2
    assert all(len(u) == 36 and u.count("-") == 4 and u == u.lower() for u in a)
    random_keys = [r.uuid for r in with_uuid(df).collect()]
    assert len(set(random_keys)) == 2 and random_keys != a


def test_audit_policies(spark):
    t0 = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(t0, t0), (None, None)],
                               "dwd_insert_time timestamp_ntz, dwd_modify_time timestamp_ntz")
    now = dt.datetime(2020, 12, 29, 1)
    always = audit(df, "u", "2020-12-29 01:00:00").collect()
    assert [(r.dwd_insert_time, r.dwd_modify_time) for r in always] == [(t0, now), (now, now)]
    if_null = audit(df, "u", "2020-12-29 01:00:00", modify="if_null").collect()
    assert [(r.dwd_insert_time, r.dwd_modify_time) for r in if_null] == [(t0, t0), (now, now)]
    assert {r.dwd_insert_user for r in always} == {"u"}


def test_dimension_with_two_snapshots_does_not_double(spark):
    fact = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0)], "province_id int, amount double")
    dim = spark.createDataFrame([(1, "A ", "20201220"), (1, "A", "20201227"), (2, "B", "20201227")],
                                "id int, province_name string, etl_date string")
    out = with_dimension(fact, dim, "province_id", ["province_name"]).groupBy("province_name").sum("amount")
    assert sorted(map(tuple, out.collect())) == [("A", 15.0), ("B", 1.0)]


def test_in_year_is_a_half_open_range(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 31, 23, 59),), (dt.datetime(2020, 1, 1),),
                                (dt.datetime(2020, 12, 31, 23, 59, 59),), (dt.datetime(2021, 1, 1),)],
                               "t timestamp_ntz")
    assert in_year(df, "t", 2020).count() == 2


def test_vector_head_and_concat(spark):
    from pyspark.ml.linalg import Vectors

    from emporia.functions.vectors import concat_vectors, vector_head
    df = spark.createDataFrame([(Vectors.sparse(6, [1, 4], [1.0, 1.0]), Vectors.dense([2.0]))],
                               ["a", "b"])
    row = df.select(vector_head(F.col("a"), 3).alias("h"), concat_vectors(F.col("a"), F.col("b")).alias("c")).first()
    assert row.h == [0.0, 1.0, 0.0]
    assert list(row.c.toArray()) == [0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 2.0]


def test_bookmark_and_year_filters_reach_the_scan(spark, data_dir, capsys):
    import os

    from emporia.operators.incremental import rows_after
    from emporia.sources.tables import read_export
    folder = os.path.join(data_dir, "sf0.001")
    users = read_export(spark, folder, "user_info")
    rows_after(users, ("operate_time", "create_time"), dt.datetime(2020, 12, 1)).explain()
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThan(operate_time" in pushed and "IsNull(operate_time)" in pushed
    assert "GreaterThan(create_time" in pushed
    fact = read_export(spark, folder, "fact_order_detail")
    in_year(fact, "order_date", 2020).select("sku_id").explain()
    plan = capsys.readouterr().out
    scan = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(order_date" in scan and "LessThan(order_date" in scan
    assert "ReadSchema: struct<sku_id:bigint,order_date:timestamp_ntz>" in plan


def test_top_products_limit_each_task_before_the_shuffle(spark, data_dir, capsys):
    import os

    from emporia.plans.products import top_products
    from emporia.sources.tables import read_export
    fact = read_export(spark, os.path.join(data_dir, "sf0.001"), "fact_order_detail")
    top_products(fact).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Scan parquet") == 1
