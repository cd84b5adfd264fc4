"""Readers and writers for Parquet tables, CSV exports, saved models and restartable outputs."""
