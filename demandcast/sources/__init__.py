"""Readers and writers: Parquet tables, CSV folders and message topics."""
