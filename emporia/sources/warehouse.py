"""A warehouse folder: one sub-folder per table, ODS and DWD tables partitioned by day.

``Warehouse.load_exports`` lays exported Parquet tables out in this shape, which is
how a fresh environment is seeded from a database dump before the nightly jobs run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.sources.schemas import DDL, ODS_USER_WITH_STATUS_DDL
from emporia.sources.sinks import write_table
from emporia.sources.tables import TableSpec, read_export, read_table

# Record key, ordering field and partition column of each warehouse table.
TABLES = {
    "ods_user_info": TableSpec("", ("id",), ("operate_time",), ("etl_date",), ODS_USER_WITH_STATUS_DDL),
    "ods_sku_info": TableSpec("", ("id",), ("create_time",), ("etl_date",), DDL["ods_sku_info"]),
    "dim_user_info": TableSpec("", ("id",), ("operate_time",), ("etl_date",), DDL["dim_user_info"]),
    "dim_sku_info": TableSpec("", ("id",), ("dwd_modify_time",), ("etl_date",), DDL["dim_sku_info"]),
    "dim_province": TableSpec("", ("id",), (), ("etl_date",), DDL["dim_province"]),
    "dim_region": TableSpec("", ("id",), (), ("etl_date",), DDL["dim_region"]),
    "fact_order_info": TableSpec("", ("order_id",), (), ("etl_date",), DDL["fact_order_info"]),
    "fact_order_detail": TableSpec("", ("id",), (), ("etl_date",), DDL["fact_order_detail"]),
    "province_consumption_day_aggr": TableSpec("", ("uuid",), ("total_count",), ("year",),
                                               DDL["province_consumption_day_aggr"]),
}


class Warehouse:
    """Table locations below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def spec(self, name: str) -> TableSpec:
        base = TABLES[name]
        return TableSpec(self.path(name), base.keys, base.order_by, base.partition_by,
                         base.schema, base.fmt)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.spec(name))

    def load_exports(self, export_dir: str, names: list[str]) -> "Warehouse":
        """Copy exported tables into their partitioned warehouse folders."""
        for name in names:
            spec = self.spec(name)
            df = read_export(self.spark, export_dir, name)
            write_table(df, spec.path, "overwrite", spec.partition_by)
        return self
