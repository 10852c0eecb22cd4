"""Table schemas, readers and writers."""

from tierwise.sources.tables import SCHEMAS, load, table_path

__all__ = ["SCHEMAS", "load", "table_path"]
