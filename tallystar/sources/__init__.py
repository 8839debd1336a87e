"""Readers and writers: typed Parquet tables, file-system helpers, export, JDBC."""
