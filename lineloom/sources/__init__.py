"""Readers: parquet tables, CSV folders, stored lineage documents and listener messages."""
