"""Readers of the landed tables, page chains, registry documents and sinks."""

from stakelens.sources.tables import read_parquet, read_table, table_path

__all__ = ["read_parquet", "read_table", "table_path"]
