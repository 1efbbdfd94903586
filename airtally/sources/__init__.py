"""Readers and writers for Parquet tables, CSV feeds, reports and persisted state."""
