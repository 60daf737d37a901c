"""Sources and sinks: declared schemas, parquet and CSV readers, CSV and JDBC writers."""

from .schemas import ALL_SCHEMAS, SOURCE_SCHEMAS, SOURCE_TABLES
from .tables import read_csv_sources, read_csv_table, read_sources, read_table

__all__ = [
    "ALL_SCHEMAS", "SOURCE_SCHEMAS", "SOURCE_TABLES", "read_table", "read_sources",
    "read_csv_table", "read_csv_sources",
    
]
