"""Declared schemas of the warehouse tables.

Every read gives a schema so that nothing is inferred: partition values such as
``etl_date`` stay ``yyyyMMdd`` strings, and times stay timestamps without time zone,
as the shop database stores them.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

USER_SOURCE_DDL = (
    "id BIGINT, login_name STRING, nick_name STRING, name STRING, phone_num STRING, "
    "email STRING, user_level STRING, birthday DATE, gender STRING, "
    "create_time TIMESTAMP_NTZ, operate_time TIMESTAMP_NTZ, status STRING"
)
SKU_SOURCE_DDL = (
    "id BIGINT, spu_id BIGINT, price DECIMAL(10,2), sku_name STRING, sku_desc STRING, "
    "weight DECIMAL(10,2), tm_id BIGINT, category3_id BIGINT, sku_default_img STRING, "
    "is_sale INT, create_time TIMESTAMP_NTZ, operate_time TIMESTAMP_NTZ"
)
AUDIT_DDL = (
    "dwd_insert_user STRING, dwd_insert_time TIMESTAMP_NTZ, "
    "dwd_modify_user STRING, dwd_modify_time TIMESTAMP_NTZ"
)

DDL = {
    "user_info": USER_SOURCE_DDL,
    # Older ODS partitions predate the status column; later loads add it.
    "ods_user_info": USER_SOURCE_DDL.replace(", status STRING", "") + ", etl_date STRING",
    "dim_user_info": USER_SOURCE_DDL.replace(", status STRING", "") + ", etl_date STRING, " + AUDIT_DDL,
    "sku_info": SKU_SOURCE_DDL,
    "ods_sku_info": SKU_SOURCE_DDL + ", etl_date STRING",
    "dim_sku_info": SKU_SOURCE_DDL + ", etl_date STRING, " + AUDIT_DDL,
    "dim_province": "id INT, province_name STRING, region_id INT, area_code STRING, "
                    "iso_code STRING, etl_date STRING",
    "dim_region": "id INT, region_name STRING, etl_date STRING",
    "fact_order_info": "order_id BIGINT, user_id BIGINT, province_id INT, order_status STRING, "
                       "total_amount DECIMAL(16,2), create_time TIMESTAMP_NTZ, "
                       "operate_time TIMESTAMP_NTZ, etl_date STRING",
    "fact_order_detail": "id BIGINT, order_id BIGINT, sku_id BIGINT, sku_name STRING, sku_num INT, "
                         "order_price DECIMAL(16,2), final_total_amount DECIMAL(16,2), "
                         "province_id INT, region_id INT, order_date TIMESTAMP_NTZ, "
                         "create_time TIMESTAMP_NTZ, source_type STRING, etl_date STRING",
    "province_consumption_day_aggr": "province_id INT, province_name STRING, region_id INT, "
                                     "region_name STRING, total_amount DOUBLE, total_count BIGINT, "
                                     "sequence INT, year INT, month INT, uuid STRING",
}

# The ODS user table after loads that carry the source's status column.
ODS_USER_WITH_STATUS_DDL = USER_SOURCE_DDL + ", etl_date STRING"


def schema_of(name: str) -> StructType:
    """The declared schema of a warehouse table."""
    return StructType.fromDDL(DDL[name])


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string (commas inside type parentheses ignored)."""
    fields = re.split(r",\s*(?![^()]*\))", ddl)
    return [f.split()[0] for f in fields]


def columns_of(name: str) -> list[str]:
    """Column names of a warehouse table, in declared order."""
    return ddl_columns(DDL[name])


USER_COLUMNS = ddl_columns(USER_SOURCE_DDL)
SKU_COLUMNS = ddl_columns(SKU_SOURCE_DDL)
AUDIT_COLUMNS = ["dwd_insert_user", "dwd_insert_time", "dwd_modify_user", "dwd_modify_time"]
