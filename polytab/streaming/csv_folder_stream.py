"""Continuous loading of CSV files as they land in manifest folders.

Files arrive as rows of a ``csv_files`` stream. Each micro-batch loads its new
files (those without a report yet) into a collection. The load is named after
the batch, so a batch that is replayed after a restart loads nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.sources.collection import Collection
from polytab.sources.folders import load_folder_files


def run_folder_stream(spark: SparkSession, files_dir: str, files_schema, manifest: DataFrame,
                      collection: Collection, checkpoint_path: str, file_glob: str = "*",
                      max_files_per_trigger: int | None = None):
    """Load the CSV-file rows arriving in ``files_dir`` (files matching ``file_glob``).

    Reports of the files are added to the table :func:`report_path` names.
    """
    stream = spark.readStream.schema(files_schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    files = stream.parquet(files_dir)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["file_id"])
        try:
            fresh = fresh.join(batch.sparkSession.read.parquet(report_path(collection)).select("file_id"), "file_id", "left_anti")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise  # otherwise no batch has written a report yet
        report, catalog, rows = load_folder_files(fresh, manifest)
        collection.load(catalog, rows, load_id=f"{checkpoint_path}#{batch_id}")
        report.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(report_path(collection))

    return (files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def report_path(collection: Collection) -> str:
    """Where the stream's load report is: one row per file."""
    return f"{collection.path}/report"
