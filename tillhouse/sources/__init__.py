"""Readers for landed CSV files, message topics, document collections and Parquet extracts."""
