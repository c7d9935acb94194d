"""Readers and writers: Parquet tables, CSV exports, JSON reports."""
