"""A current-state table of users, fed by the ODS deltas as a stream.

A micro-batch stores its newest version per id in a folder of its own and rewrites nothing
else. Reading the table keeps the newest version over all batches, so an older version that
arrives late never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.aggregates import change_time
from emporia.operators.windows import latest_per_key
from emporia.session import fresh_dir
from emporia.sources.schemas import DDL, columns_of
from emporia.sources.warehouse import Warehouse
from emporia.streaming.batches import newest_rows, write_batch

STATE_COLUMNS = columns_of("ods_user_info")


def _newest():
    return [change_time(("operate_time", "create_time")).desc_nulls_last(), F.col("etl_date").desc()]


def store_versions(batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Store the newest version of each user in a batch."""
    write_batch(latest_per_key(batch.select(*STATE_COLUMNS), ["id"], _newest()), state_path, batch_id)


def stream_user_current_state(spark: SparkSession, ods_path: str, state_path: str,
                              checkpoint: str, files_per_batch: int = 1,
                              newest_files_first: bool = True) -> None:
    """Run the stream until the ODS folder is drained (``availableNow``)."""
    source = (spark.readStream.schema(DDL["ods_user_info"])
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", str(newest_files_first).lower())
              .parquet(ods_path))
    query = (source.writeStream
             .foreachBatch(lambda df, batch_id: store_versions(df, batch_id, state_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest version of every user in a current-state table."""
    return newest_rows(spark, state_path, DDL["ods_user_info"], ["id"], _newest()).select(*STATE_COLUMNS)


def stream_user_current_state_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream the ODS user partitions (newest files first) into a current-state table."""
    root = fresh_dir(spark, "stream-users")
    wh = Warehouse(spark, root).load_exports(export_dir, ["ods_user_info"])
    state = f"{root}/user_current_state"
    stream_user_current_state(spark, wh.path("ods_user_info"), state, f"{root}/_checkpoint")
    return read_current_state(spark, state)


STREAM_USER_CURRENT_STATE_SQL = """
SELECT id, login_name, nick_name, name, phone_num, email, user_level, birthday, gender,
       create_time, operate_time, etl_date
FROM (SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY coalesce(operate_time, create_time) DESC NULLS LAST, etl_date DESC) AS rn
      FROM ods_user_info)
WHERE rn = 1"""
