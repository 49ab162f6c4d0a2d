"""Readers for Parquet tables, CSV exports and raw export lines."""
