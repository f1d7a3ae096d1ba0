"""Writers: files in every format, catalog tables, JDBC, copies."""

from aerolake.sinks.writers import (
    CSV_WRITE_OPTIONS, append_table, copy_dataset, count_written, overwrite_table,
    write_compact, write_csv, write_jdbc, write_json, write_parquet,
    write_parquet_max_rows, write_partitioned, write_sorted,
)

__all__ = ["CSV_WRITE_OPTIONS", "append_table", "copy_dataset", "count_written",
           "overwrite_table", "write_compact", "write_csv", "write_jdbc", "write_json",
           "write_parquet", "write_parquet_max_rows", "write_partitioned", "write_sorted"]
