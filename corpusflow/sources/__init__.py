"""Readers and writers: Parquet tables, line tables, key/value text folders."""
