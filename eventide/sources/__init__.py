"""Readers of raw tables and feeds, and parsers of their line formats."""

from eventide.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
