"""Jobs: what changed between loads, and which languages namespaces hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.operators import changes
from polytab.operators.catalog import with_field_types
from polytab.operators.schemas import evolve_types
from polytab.plans._io import write_and_read, write_table
from polytab.tables import Tables


def dataset_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added, removed and changed between successive loads of each keyed dataset."""
    t = Tables(spark, folder)
    return changes.load_changes(t.dataset_loads, t.datasets)


def dataset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of the rows of keyed datasets, with the loads during which it held, written as a table."""
    t = Tables(spark, folder)
    return write_and_read(spark, changes.row_versions(t.dataset_loads, t.datasets), "history")


def schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Field types through all loads of each dataset. The loads are stored beside a catalog whose types read them all."""
    t = Tables(spark, folder)
    steps = write_and_read(spark, evolve_types(t.dataset_loads, t.datasets), "type_steps")
    last = steps.groupBy("dataset_id", "pos").agg(F.max_by("type_after", "load_no").alias("field_type"))
    types = last.groupBy("dataset_id").agg(F.array_sort(F.collect_list(F.struct("pos", "field_type"))).alias("_types"))
    widened = with_field_types(F.col("info"), F.transform("_types", lambda x: x["field_type"]))
    catalog = t.datasets.join(types, "dataset_id").withColumn("info", widened).drop("_types")
    write_table(spark, catalog, "widened_catalog")
    write_table(spark, t.dataset_loads.withColumnRenamed("load_no", "part_id"), "loaded_rows", sort_by=["dataset_id"])
    return steps


def namespace_language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Languages that each namespace's datasets declare, against its default language."""
    t = Tables(spark, folder)
    return changes.namespace_languages(t.namespace_list, t.datasets)
