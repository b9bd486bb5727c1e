"""Table readers, keyed upsert tables and topic connectors."""

from .keyed import KeyedTable, scan_day
from .tables import read_table, read_table_stream

__all__ = ["KeyedTable", "read_table", "read_table_stream", "scan_day"]
