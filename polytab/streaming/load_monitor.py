"""Running per-day load counts and bytes per dataset as records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def daily_loads(records: DataFrame) -> DataFrame:
    """Per dataset and day of ``loaded_at``: records and UTF-8 bytes of ``j`` (null as 0).

    No watermark: a late row still counts in the day of its own
    ``loaded_at``. State holds one row per dataset and day.
    """
    return records.groupBy("dataset_id", F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.octet_length("j"), F.lit(0))).cast("bigint").alias("bytes"))


def run_load_monitor(spark: SparkSession, records_dir: str, schema, result_path: str,
                     checkpoint_path: str, file_glob: str = "*", available_now: bool = True):
    """Start the monitor over the record files in ``records_dir`` matching ``file_glob``.

    The aggregate is kept in the streaming state (checkpointed); each
    micro-batch adds the updated totals to the result table under its batch
    id. Readers take them with :func:`latest_totals`, also during a write.
    """
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(records_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # one small file, so that the totals of a batch appear all at once
        batch.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("append").parquet(result_path)

    writer = (daily_loads(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The totals of the newest batch; a batch written twice by a restart counts once."""
    totals = spark.read.parquet(result_path)
    newest = totals.agg(F.max("batch_id")).first()[0]
    return totals.where(F.col("batch_id") == newest).drop("batch_id").distinct()
