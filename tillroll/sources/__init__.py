"""Readers for the raw inputs: sale CSV files, grid text files, message topics,
storage notifications, and the Parquet tables that hold them."""

from tillroll.sources.tables import read_table

__all__ = ["read_table"]
