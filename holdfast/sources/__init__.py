"""I/O for Parquet tables, CSV exports, upsert tables and scratch storage."""
