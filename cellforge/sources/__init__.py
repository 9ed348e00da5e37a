"""Readers for the raw landing tables, with fixed schemas."""

from cellforge.sources.tables import SCHEMAS, RawTables, read_table

__all__ = ["SCHEMAS", "RawTables", "read_table"]
