"""Readers for the Parquet tables and export files, and written intermediates."""
