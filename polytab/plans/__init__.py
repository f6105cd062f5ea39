"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the catalog's input tables as ``<name>.parquet``.
"""
