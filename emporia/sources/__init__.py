"""Readers and writers: declared-schema scans, the partitioned upsert and result sinks."""

from emporia.sources.tables import (TableSpec, query, read_csv, read_export, read_jdbc,
                                    read_table, table_exists)
from emporia.sources.sinks import (register_table, upsert, write_jdbc, write_partitions,
                                   write_table, write_text)

__all__ = [
    "TableSpec", "query", "read_csv", "read_export", "read_jdbc", "read_table", "table_exists",
    "register_table", "upsert", "write_jdbc", "write_partitions", "write_table", "write_text",
]
