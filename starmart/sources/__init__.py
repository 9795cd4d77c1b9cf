"""Readers and writers: Parquet tables, CSV exports, saved star schemas and the warehouse."""
