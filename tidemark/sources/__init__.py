"""Readers for the raw tables and landed files, and the table store."""

from tidemark.sources.tables import RawTables, read_table

__all__ = ["RawTables", "read_table"]
