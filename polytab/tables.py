"""Access to the input tables of a catalog folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The tables of the catalog are:

- ``namespace_list``: dataset namespaces
- ``manifest``: what the loader is asked to load
- ``descriptors``: fetched ``datapackage.json`` bodies
- ``csv_files``: raw CSV file texts
- ``source_updates``: new texts of files and descriptors, seen after they were fetched
- ``datasets``: the catalog of loaded datasets
- ``records``: the unified table, one JSON row (or chunk) per record
- ``dataset_loads``: successive complete loads of datasets with a key
- ``term_bags``: multisets of terms
- ``assertions``: stored check results
- ``localities`` and ``addresses``: a typed city-code dataset and
  addresses to place with it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_pattern(folder: str, name: str) -> str:
    """A table's path for streams, as a pattern that only it matches: streams take single files no other way."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


class Tables:
    """Lazy accessor: ``Tables(spark, folder).records``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def but(self, **tables: DataFrame) -> Tables:
        """The same tables, with others in place of those named."""
        other = Tables(self.spark, self.folder)
        other.__dict__.update(self.__dict__, **tables)
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
