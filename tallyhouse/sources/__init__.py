"""Readers and writers: Parquet tables, XML files, databases, JSON archives and job outputs."""
