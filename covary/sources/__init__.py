"""Readers and writers: parquet tables, stored web pages, the paged feed, export files."""
