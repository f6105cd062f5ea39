"""Jobs: streaming loads over the input tables, run until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polytab.plans._io import new_collection
from polytab.session import new_output_dir
from polytab.streaming.csv_folder_stream import report_path, run_folder_stream
from polytab.streaming.load_monitor import latest_totals, run_load_monitor
from polytab.tables import Tables, table_pattern


def load_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and day, records loaded and their bytes, kept up to date as records stream in."""
    t = Tables(spark, folder)
    base = new_output_dir(spark, "load_monitor")
    q = run_load_monitor(spark, table_pattern(folder, "records"), t.records.schema, f"{base}/result", f"{base}/checkpoint")
    q.awaitTermination()
    return latest_totals(spark, f"{base}/result").select("dataset_id", "day", "n_records", "bytes")


def csv_folder_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files of manifest folders loaded as they arrive; the report once all have arrived."""
    t = Tables(spark, folder)
    collection = new_collection(t, "folder_stream")
    q = run_folder_stream(spark, table_pattern(folder, "csv_files"), t.csv_files.schema, t.manifest, collection,
                          f"{collection.path}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(report_path(collection)).select("file_id", "urn", "n_cols", "n_rows", "status")
