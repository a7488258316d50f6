"""Data sources and storage: Parquet tables, message topics, object stores and scratch space."""
