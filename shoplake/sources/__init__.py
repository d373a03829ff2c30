"""Readers for the raw zone: landed Parquet tables, CSV change files and JSON event files."""
