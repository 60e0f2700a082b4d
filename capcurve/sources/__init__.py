"""Readers and writers: raw tables, landed JSON, CSV, databases and keyed Parquet tables."""
