"""Readers for Parquet tables, ZIP archives, standalone CSV files and attribute uploads."""
