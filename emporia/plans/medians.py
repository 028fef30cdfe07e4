"""Median line amounts per province beside the median of the region on the lines.

The province groups carry the line's own ``region_id`` (NULL is a group of its own),
and the region medians are joined on it; a province group without a region match keeps
NULL region columns. Medians are exact by default, computed from counts per distinct
amount so that no group's lines are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.dates import in_year
from emporia.operators.aggregates import exact_median, median_of_counts, value_counts
from emporia.operators.joins import with_dimension
from emporia.session import fresh_dir, materialize
from emporia.sources.sinks import write_table
from emporia.sources.tables import read_export

MEDIAN_COLUMNS = ["province_id", "province_name", "region_id", "region_name", "provincemedian",
                  "regionmedian"]
APPROX_ACCURACY = 10000


def _approx_median(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """A median within 1/APPROX_ACCURACY of rank, always one of the group's values."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(value, 0.5, APPROX_ACCURACY).cast("double").alias(name))


def province_region_median(fact: DataFrame, province: DataFrame, region: DataFrame,
                           year: int = 2020, exact: bool = True) -> DataFrame:
    """Median line amount per province group beside the median of its line's region.

    Each line counts towards its province group (province_id, the line's region_id) and
    towards its region. Exact medians scan and shuffle the lines once: they are counted per
    province group and amount, and the regions' counts are sums of these. A window over the
    few groups of each region then attaches the region median to its province rows. Province
    groups need a current province; the region median needs a current region, else it stays
    NULL.
    """
    amount, keys = "final_total_amount", ["level", "pid", "rid"]
    lines = in_year(fact, "order_date", year).select(F.lit("province").alias("level"), F.col("province_id").alias("pid"),
                                                     F.col("region_id").alias("rid"), amount)
    if exact:
        provinces = materialize(value_counts(lines, keys, amount))
        regions = (provinces.groupBy("rid", amount).agg(F.sum("_c").alias("_c"), F.sum("_r").alias("_r"))
                            .withColumn("level", F.lit("region")))
        medians = median_of_counts(provinces.unionByName(regions, allowMissingColumns=True), keys, amount, "median")
    else:
        medians = _approx_median(lines, keys, amount, "median").unionByName(
            _approx_median(lines.withColumn("level", F.lit("region")), ["level", "rid"], amount, "median"), allowMissingColumns=True)
    of_region = F.max(F.when(F.col("level") == "region", F.col("median"))).over(Window.partitionBy("rid"))
    groups = (medians.withColumn("_region_median", of_region)
                     .where(F.col("level") == "province")
                     .select(F.col("pid").alias("province_id"), F.col("rid").alias("region_id"),
                             F.col("median").alias("provincemedian"), "_region_median"))
    return (with_dimension(groups, province, "province_id", ["province_name"])
                  .transform(with_dimension, region, "region_id", ["region_name"], how="left")
                  .withColumn("regionmedian",
                              F.when(F.col("region_name").isNotNull(), F.col("_region_median")))
                  .select(*MEDIAN_COLUMNS))


def region_medians(fact: DataFrame, region: DataFrame, year: int = 2020) -> DataFrame:
    """Median line amount of each current region that has lines in the year."""
    lines = in_year(fact, "order_date", year).where(F.col("region_id").isNotNull())
    medians = exact_median(lines, ["region_id"], "final_total_amount", "regionmedian")
    return (with_dimension(medians, region, "region_id", ["region_name"])
            .select("region_id", "region_name", "regionmedian"))


def median_report(medians: DataFrame, n: int = 5) -> DataFrame:
    """The first n median rows by region (NULL last) and province."""
    return medians.orderBy(F.col("region_id").asc_nulls_last(), F.col("province_id")).limit(n)


def distinct_buyers_approx(orders: DataFrame, province: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct buyers and exact orders per province and month.

    Buyers come from a DataSketches HLL sketch per group: small groups are counted
    from their hash list (practically exact), large ones with about 0.4% standard
    error at ``lg_k=16``, in a fixed 64 KB per group however many buyers there are.
    """
    return (with_dimension(orders.where(F.col("user_id").isNotNull()), province, "province_id",
                           ["province_name"])
                  .groupBy(F.year("create_time").alias("year"), F.month("create_time").alias("month"),
                           "province_id", "province_name")
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("buyers"),
                       F.count(F.lit(1)).alias("orders")))


def _inputs(spark: SparkSession, export_dir: str):
    return (read_export(spark, export_dir, "fact_order_detail"),
            read_export(spark, export_dir, "dim_province"),
            read_export(spark, export_dir, "dim_region"))


def province_region_median_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replace the result table ``nationmedian`` and return its rows."""
    path = f"{fresh_dir(spark, 'results')}/nationmedian"
    write_table(province_region_median(*_inputs(spark, export_dir)), path)
    return spark.read.parquet(path).select(*MEDIAN_COLUMNS)


def median_report_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """The first five province median rows by region and province."""
    return median_report(province_region_median(*_inputs(spark, export_dir)))


def region_median_report_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Exact median line amount of every region for 2020."""
    return region_medians(read_export(spark, export_dir, "fact_order_detail"),
                          read_export(spark, export_dir, "dim_region"))


def province_region_median_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Approximate province and region medians within a rank bound."""
    return province_region_median(*_inputs(spark, export_dir), exact=False)


def distinct_buyers_approx_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimated distinct buyers and exact orders per province and month."""
    return distinct_buyers_approx(read_export(spark, export_dir, "fact_order_info"),
                                  read_export(spark, export_dir, "dim_province"))


PROVINCE_REGION_MEDIAN_SQL = """
WITH p AS (SELECT id, province_name FROM dim_province
           WHERE etl_date = (SELECT max(etl_date) FROM dim_province)),
r AS (SELECT id, region_name FROM dim_region
      WHERE etl_date = (SELECT max(etl_date) FROM dim_region)),
y AS (SELECT province_id, region_id, CAST(final_total_amount AS DOUBLE) AS amount
      FROM fact_order_detail
      WHERE order_date >= TIMESTAMP '2020-01-01 00:00:00'
        AND order_date < TIMESTAMP '2021-01-01 00:00:00'),
pm AS (SELECT y.province_id, p.province_name, y.region_id, median(amount) AS provincemedian
       FROM y JOIN p ON y.province_id = p.id GROUP BY 1, 2, 3),
rm AS (SELECT y.region_id, r.region_name, median(amount) AS regionmedian
       FROM y JOIN r ON y.region_id = r.id GROUP BY 1, 2)
SELECT pm.province_id, pm.province_name, pm.region_id, rm.region_name, pm.provincemedian,
       rm.regionmedian
FROM pm LEFT JOIN rm ON pm.region_id = rm.region_id"""

REGION_MEDIAN_REPORT_SQL = """
SELECT f.region_id, r.region_name, median(CAST(f.final_total_amount AS DOUBLE)) AS regionmedian
FROM fact_order_detail f JOIN dim_region r ON f.region_id = r.id
WHERE r.etl_date = (SELECT max(etl_date) FROM dim_region)
  AND f.order_date >= TIMESTAMP '2020-01-01 00:00:00'
  AND f.order_date < TIMESTAMP '2021-01-01 00:00:00'
GROUP BY 1, 2"""

MEDIAN_REPORT_SQL = PROVINCE_REGION_MEDIAN_SQL + """
ORDER BY pm.region_id NULLS LAST, pm.province_id
LIMIT 5"""
