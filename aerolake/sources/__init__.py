"""Readers: table folders, files in every supported format, landed objects."""

from aerolake.sources.tables import read_table
from aerolake.sources.files import (
    inventory_files, read_csv, read_csv_by_header, read_csv_dialect,
    read_json, read_json_array, read_modified_after, read_orc, read_parquet, read_partitioned,
    select_from_files,
)

__all__ = [
    "read_table",
    "inventory_files", "read_csv", "read_csv_by_header", "read_csv_dialect",
    "read_json", "read_json_array", "read_modified_after",
    "read_orc", "read_parquet", "read_partitioned", "select_from_files",
    
    
]
