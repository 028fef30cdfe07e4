"""Table specifications and readers.

A warehouse table is a folder of Parquet files, usually partitioned by ``etl_date``.
``TableSpec`` carries how a keyed table is maintained: the record key, the ordering
(precombine) field that decides between versions, and the partition column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.sources.schemas import schema_of


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and how its rows are keyed.

    keys:          record key; unique per partition
    order_by:      ordering field(s); the greatest value wins within a batch
    partition_by:  partition columns (``etl_date`` for ODS and DWD tables)
    schema:        DDL of the table; reads never infer types
    """

    path: str
    keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ("etl_date",)
    schema: str | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def struct(self) -> StructType | None:
        return StructType.fromDDL(self.schema) if self.schema else None


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported table ``{folder}/{name}.parquet`` with its declared schema."""
    schema = schema_of(name)
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet").select(*schema.fieldNames())


def table_exists(spark: SparkSession, spec: TableSpec) -> bool:
    """Whether a table can be opened at its path."""
    try:
        spark.read.format(spec.fmt).schema(spec.struct()).load(spec.path)
    except AnalysisException:
        return False
    return True


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a warehouse table; a missing table reads as empty (a first load)."""
    schema = spec.struct()
    reader = spark.read.format(spec.fmt).options(**spec.options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(spec.path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV with a header line. Without a schema every column is a string."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a database table or ``(subquery) alias`` in parallel.

    Give ``column`` with bounds and ``num_partitions`` (or a list of ``predicates``) so
    the read is split over many tasks; filters on the result are pushed into the
    database's WHERE clause where they are plain comparisons.
    """
    props = dict(properties or {})
    if predicates is not None:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
