"""Readers for the input tables and writers for the migrated tables."""

from relata.sources.sinks import append_rows, insert_select, write_clustered, write_table
from relata.sources.tables import (
    EXPORT_SCHEMAS,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    TABLE_SCHEMAS,
    read_source,
    read_table,
    scan_source,
    table_path,
)

__all__ = [
    "EXPORT_SCHEMAS",
    "SOURCE_COLUMNS",
    "SOURCE_SCHEMA",
    "TABLE_SCHEMAS",
    "append_rows",
    "insert_select",
    "read_source",
    "read_table",
    "scan_source",
    "table_path",
    "write_clustered",
    "write_table",
]
