"""Readers for extract tables and delimited text extracts."""

from ledgerlens.sources.tables import Extract, read_table

__all__ = ["Extract", "read_table"]
