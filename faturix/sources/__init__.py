"""Readers and writers: statement files, Parquet tables, CSV exports and relational databases."""
