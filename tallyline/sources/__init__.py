"""Readers for the raw tables: Parquet, CSV exports and manually uploaded files."""
