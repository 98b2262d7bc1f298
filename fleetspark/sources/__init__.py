"""Readers and writers: Parquet tables, raw text, CSV, catalog, JDBC and JSON."""
