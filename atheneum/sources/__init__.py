"""Readers and writers: Parquet tables, keyed tables, JDBC and raw files."""
