"""Readers and writers for CSV exports, text files, Parquet tables, databases and object stores."""
