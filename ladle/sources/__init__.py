"""Readers: Parquet source tables, typed CSV files, delivered CSV records, JDBC."""
