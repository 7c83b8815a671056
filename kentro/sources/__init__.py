"""Readers for Parquet tables and the headerless text formats."""
