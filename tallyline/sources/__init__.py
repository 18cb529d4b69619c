"""Readers and writers for Parquet tables, databases, export files and page directories."""
