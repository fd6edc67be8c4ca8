"""Readers: parquet tables, CSV extract records and delimited extract lines."""
