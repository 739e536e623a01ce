"""Readers and writers for Parquet tables and exports, JSON files, SQL and relational databases."""
