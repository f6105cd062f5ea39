"""Writing job outputs below the shared folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.session import new_output_dir
from polytab.sources.collection import Collection
from polytab.tables import Tables


def new_collection(t: Tables, label: str) -> Collection:
    """The tables of a folder as a collection to load into; what is loaded goes to a fresh folder."""
    return Collection(t.spark, new_output_dir(t.spark, label), t.datasets, t.records)


def write_table(spark: SparkSession, df: DataFrame, label: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a fresh folder; returns its path.

    Rows of a partition are first brought together, large ones in several tasks, so that files stay few. With
    ``sort_by`` rows of a key are brought together in the same way, but files hold many keys in order: their number
    follows the size of the table, not the number of keys, and a filter on the key still skips most pages.
    """
    path = new_output_dir(spark, label)
    if partition_by or sort_by:
        df = df.hint("rebalance", *map(F.col, partition_by or sort_by))
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, label: str,
                   partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Persist ``df`` and return the stored table, with the original column order and types."""
    path = write_table(spark, df, label, partition_by, sort_by)
    back = spark.read.parquet(path)
    kept = partition_by or ()  # partition values are read with types of their own
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) if f.name in kept else back[f.name]
                         for f in df.schema.fields])
