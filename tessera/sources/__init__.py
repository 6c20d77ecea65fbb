"""Readers and writers: Parquet tables, vendor JSON feeds, CSV, event logs, JDBC."""
