"""Readers and writers: Parquet tables, delimited text, side files, archives,
nested records and message topics."""
