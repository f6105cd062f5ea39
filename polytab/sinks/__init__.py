"""Sinks: writing datasets and query results as CSV, JSON Lines and Parquet."""
