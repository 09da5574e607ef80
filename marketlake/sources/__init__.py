"""Reading the lake's tables and writing results back."""

from marketlake.sources.tables import SCHEMAS, Store, read_table, table_path
from marketlake.sources.sinks import lake_root, read_back, write_table

__all__ = ["SCHEMAS", "Store", "read_table", "table_path", "lake_root", "read_back", "write_table"]
