"""Readers for dues and contacts stored as Parquet tables or raw CSV exports."""
