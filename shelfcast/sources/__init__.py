"""Readers and writers: parquet tables, the shop database, holiday feeds, run folders."""
