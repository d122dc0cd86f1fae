"""Typed readers and writers."""

from repflow.sources.tables import load_table, load_tables

__all__ = ["load_table", "load_tables"]
