"""Jobs against their reference SQL, run by DuckDB over the same exports."""

import os

import pytest

from emporia.plans import (baskets, checks, cohorts, consumption, daily, dimensions, features, forecasts,
                           history, ingest, medians, products, repairs, snapshots, wide_lines)
from emporia.streaming import current_state, order_lines
from tests.compare import assert_same

CASES = {
    "user_sku_index": (features.user_sku_index_job, features.USER_SKU_INDEX_SQL),
    "user_sku_pairs_text": (features.user_sku_pairs_text_job, features.USER_SKU_PAIRS_TEXT_SQL),
    "user_sku_pairs_preview": (features.user_sku_pairs_preview_job,
                               features.USER_SKU_PAIRS_PREVIEW_SQL),
    "user_sku_one_hot": (features.user_sku_one_hot_job, features.USER_SKU_ONE_HOT_SQL),
    "one_hot_preview": (features.one_hot_preview_job, features.ONE_HOT_PREVIEW_SQL),
    "user_purchase_baskets": (features.user_purchase_baskets_job, features.USER_PURCHASE_BASKETS_SQL),
    "user_dense_index": (features.user_dense_index_job, features.USER_DENSE_INDEX_SQL),
    "sku_dense_index": (features.sku_dense_index_job, features.SKU_DENSE_INDEX_SQL),
    "sku_string_index": (features.sku_string_index_job, features.SKU_STRING_INDEX_SQL),
    "sku_one_hot_encode": (features.sku_one_hot_encode_job, features.SKU_ONE_HOT_ENCODE_SQL),
    "unbought_popular_skus": (features.unbought_popular_skus_job, features.UNBOUGHT_POPULAR_SKUS_SQL),
    "ingest_users": (ingest.ingest_users_job, ingest.INGEST_USERS_SQL),
    "ingest_skus": (ingest.ingest_skus_job, ingest.INGEST_SKUS_SQL),
    "ingest_users_restart": (ingest.ingest_users_restart_job, ingest.INGEST_USERS_SQL),
    "initial_load_users": (ingest.initial_load_users_job, ingest.INITIAL_LOAD_USERS_SQL),
    "merge_dim_user": (dimensions.merge_dim_user_job, dimensions.MERGE_DIM_USER_SQL),
    "merge_dim_user_keep_insert_time": (dimensions.merge_dim_user_keep_insert_time_job,
                                        dimensions.MERGE_DIM_USER_KEEP_INSERT_TIME_SQL),
    "merge_dim_user_backfill": (dimensions.merge_dim_user_backfill_job,
                                dimensions.MERGE_DIM_USER_BACKFILL_SQL),
    "merge_dim_sku_restart": (dimensions.merge_dim_sku_restart_job, dimensions.MERGE_DIM_SKU_SQL),
    "rebuild_dim_user_from_ods": (dimensions.rebuild_dim_user_from_ods_job,
                                  dimensions.REBUILD_DIM_USER_FROM_ODS_SQL),
    "daily_warehouse_run": (daily.daily_warehouse_run_job, daily.DAILY_WAREHOUSE_RUN_SQL),
    "dim_user_current": (snapshots.dim_user_current_job, snapshots.DIM_USER_CURRENT_SQL),
    "sku_key_range_check": (snapshots.sku_key_range_check_job, snapshots.SKU_KEY_RANGE_CHECK_SQL),
    "ods_user_high_water_mark": (snapshots.ods_user_high_water_mark_job,
                                 snapshots.ODS_USER_HIGH_WATER_MARK_SQL),
    "ods_sku_high_water_mark": (snapshots.ods_sku_high_water_mark_job,
                                snapshots.ODS_SKU_HIGH_WATER_MARK_SQL),
    "dim_partition_count": (snapshots.dim_partition_count_job, snapshots.DIM_PARTITION_COUNT_SQL),
    "ods_partition_list": (snapshots.ods_partition_list_job, snapshots.ODS_PARTITION_LIST_SQL),
    "ods_sku_partition_list": (snapshots.ods_sku_partition_list_job, snapshots.ODS_SKU_PARTITION_LIST_SQL),
    "ods_attach_partition": (snapshots.ods_attach_partition_job, snapshots.ODS_ATTACH_PARTITION_SQL),
    "dim_user_history": (history.dim_user_history_job, history.DIM_USER_HISTORY_SQL),
    "bought_together": (baskets.bought_together_job, baskets.BOUGHT_TOGETHER_SQL),
    "order_line_wide_table": (wide_lines.order_line_wide_table_job, wide_lines.ORDER_LINE_WIDE_TABLE_SQL),
    "growing_spend_streaks": (cohorts.growing_spend_streaks_job, cohorts.GROWING_SPEND_STREAKS_SQL),
    "buyer_month_retention": (cohorts.buyer_month_retention_job, cohorts.BUYER_MONTH_RETENTION_SQL),
    "repair_missed_changes": (repairs.repair_missed_changes_job, repairs.REPAIR_MISSED_CHANGES_SQL),
    "sku_demand_forecast": (forecasts.sku_demand_forecast_job, forecasts.SKU_DEMAND_FORECAST_SQL),
    "orphan_order_lines": (checks.orphan_order_lines_job, checks.ORPHAN_ORDER_LINES_SQL),
    "duplicate_order_lines": (checks.duplicate_order_lines_job, checks.DUPLICATE_ORDER_LINES_SQL),
    "missed_sku_updates": (checks.missed_sku_updates_job, checks.MISSED_SKU_UPDATES_SQL),
    "late_rows_missed": (checks.late_rows_missed_job, checks.LATE_ROWS_MISSED_SQL),
    "source_ods_reconciliation": (checks.source_ods_reconciliation_job,
                                  checks.SOURCE_ODS_RECONCILIATION_SQL),
    "ods_key_versions": (checks.ods_key_versions_job, checks.ODS_KEY_VERSIONS_SQL),
    "dim_snapshot_diff": (checks.dim_snapshot_diff_job, checks.DIM_SNAPSHOT_DIFF_SQL),
    "province_month_consumption": (consumption.province_month_consumption_job,
                                   consumption.PROVINCE_MONTH_CONSUMPTION_SQL),
    "province_month_consumption_upsert": (consumption.province_month_consumption_upsert_job,
                                          consumption.PROVINCE_MONTH_CONSUMPTION_SQL),
    "province_month_consumption_by_load_day": (consumption.province_month_consumption_by_load_day_job,
                                               consumption.PROVINCE_MONTH_CONSUMPTION_BY_LOAD_DAY_SQL),
    "province_month_report": (consumption.province_month_report_job,
                              consumption.PROVINCE_MONTH_REPORT_SQL),
    "province_month_top3": (consumption.province_month_top3_job, consumption.PROVINCE_MONTH_TOP3_SQL),
    "province_day_consumption": (consumption.province_day_consumption_job,
                                 consumption.PROVINCE_DAY_CONSUMPTION_SQL),
    "region_month_consumption": (consumption.region_month_consumption_job,
                                 consumption.REGION_MONTH_CONSUMPTION_SQL),
    "top_products": (products.top_products_job, products.TOP_PRODUCTS_SQL),
    "top_products_by_region": (products.top_products_by_region_job, products.TOP_PRODUCTS_BY_REGION_SQL),
    "top_products_approx": (products.top_products_approx_job, products.TOP_PRODUCTS_APPROX_SQL),
    "sku_month_sales": (products.sku_month_sales_job, products.SKU_MONTH_SALES_SQL),
    "sku_buyer_counts": (products.sku_buyer_counts_job, products.SKU_BUYER_COUNTS_SQL),
    "user_order_summary": (products.user_order_summary_job, products.USER_ORDER_SUMMARY_SQL),
    "sku_revenue_median": (products.sku_revenue_median_job, products.SKU_REVENUE_MEDIAN_SQL),
    "province_region_median": (medians.province_region_median_job, medians.PROVINCE_REGION_MEDIAN_SQL),
    "median_report": (medians.median_report_job, medians.MEDIAN_REPORT_SQL),
    "region_median_report": (medians.region_median_report_job, medians.REGION_MEDIAN_REPORT_SQL),
    "stream_user_current_state": (current_state.stream_user_current_state_job,
                                  current_state.STREAM_USER_CURRENT_STATE_SQL),
    "stream_province_month_consumption": (order_lines.stream_province_month_consumption_job,
                                          order_lines.STREAM_PROVINCE_MONTH_CONSUMPTION_SQL),
    "stream_top_products": (order_lines.stream_top_products_job, products.TOP_PRODUCTS_SQL),
}
ORDERED = {"province_month_report", "median_report", "top_products_approx", "user_sku_pairs_preview"}


def _odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the exports")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, data_dir, name):
    """The odd tables repeat rows and keys and carry NULLs."""
    folder = _odd(data_dir)
    job, sql = CASES[name]
    assert_same(job(spark, folder), folder, sql, ordered=name in ORDERED)


def _within_rank_bound(median, amounts):
    n = len(amounts)
    if n == 0:
        return median is None
    return (median in amounts and sum(a <= median for a in amounts) >= 0.49 * n
            and sum(a >= median for a in amounts) >= 0.49 * n)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approximate_medians_within_rank_bound(spark, data_dir, folder_name):
    import duckdb
    folder = _odd(data_dir) if folder_name == "odd" else os.path.join(data_dir, folder_name)
    got = medians.province_region_median_approx_job(spark, folder).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW f AS SELECT * FROM read_parquet('{folder}/fact_order_detail.parquet') "
                "WHERE order_date >= TIMESTAMP '2020-01-01' AND order_date < TIMESTAMP '2021-01-01'")
    for row in got:
        region_filter = "region_id IS NULL" if row.region_id is None else f"region_id = {row.region_id}"
        by_province = [float(a) for (a,) in con.execute(
            f"SELECT final_total_amount FROM f WHERE province_id = {row.province_id} AND {region_filter} "
            "AND final_total_amount IS NOT NULL").fetchall()]
        assert _within_rank_bound(row.provincemedian, by_province), row
        if row.region_name is not None:
            by_region = [float(a) for (a,) in con.execute(
                f"SELECT final_total_amount FROM f WHERE region_id = {row.region_id} "
                "AND final_total_amount IS NOT NULL").fetchall()]
            assert _within_rank_bound(row.regionmedian, by_region), row


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, data_dir, folder_name):
    import duckdb
    folder = _odd(data_dir) if folder_name == "odd" else os.path.join(data_dir, folder_name)
    got = {(r.year, r.month, r.province_id): (r.buyers, r.orders)
           for r in medians.distinct_buyers_approx_job(spark, folder).collect()}
    sql = f"""
    WITH p AS (SELECT id FROM read_parquet('{folder}/dim_province.parquet')
               WHERE etl_date = (SELECT max(etl_date) FROM read_parquet('{folder}/dim_province.parquet')))
    SELECT CAST(year(create_time) AS INT), CAST(month(create_time) AS INT), province_id,
           count(DISTINCT user_id), count(*)
    FROM read_parquet('{folder}/fact_order_info.parquet')
    WHERE user_id IS NOT NULL AND province_id IN (SELECT id FROM p) GROUP BY 1, 2, 3"""
    exact = duckdb.sql(sql).fetchall()
    assert len(exact) == len(got)
    for y, m, p, n, orders in exact:
        buyers, got_orders = got[(y, m, p)]
        assert got_orders == orders
        assert abs(buyers - n) <= 0.05 * n


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = consumption.province_month_consumption_job(spark, folder).collect()
            rows += features.user_dense_index_job(spark, folder).collect()
            runs.append(sorted(map(str, rows)))
        assert runs[0] == runs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
