"""Storage reports: logical bytes per dataset and namespace, and on-disk bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.operators.catalog import make_urn


def size_text(b: Column) -> Column:
    """Readable size in the style of ``pg_size_pretty``: bytes, kB, MB, GB, TB."""
    out = F.concat(b.cast("string"), F.lit(" bytes"))
    for power, unit in ((1, "kB"), (2, "MB"), (3, "GB"), (4, "TB")):
        div = float(1024 ** power)
        out = F.when(b >= F.lit(10 * 1024 ** power) - F.lit(div / 2),
                     F.concat(F.round(b / F.lit(div)).cast("bigint").cast("string"), F.lit(" " + unit))).otherwise(out)
    return out


def record_usage(records: DataFrame) -> DataFrame:
    """Per dataset: records and summed UTF-8 bytes of ``j`` (null as 0)."""
    return records.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("j"), F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"))


def storage_by_dataset(records: DataFrame, datasets: DataFrame) -> DataFrame:
    usage = record_usage(records)
    cat = datasets.select("dataset_id", make_urn(F.col("namespace"), F.col("name")).alias("urn"))
    out = cat.join(usage, "dataset_id", "left").select(
        "dataset_id", "urn",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
    return out.withColumn("size_text", size_text(F.col("bytes")))


def storage_by_namespace(records: DataFrame, datasets: DataFrame, namespaces: DataFrame) -> DataFrame:
    per_ds = storage_by_dataset(records, datasets).join(datasets.select("dataset_id", "namespace"), "dataset_id")
    agg = per_ds.groupBy("namespace").agg(F.count(F.lit(1)).alias("n_datasets"),
                                           F.sum("n_records").alias("n_records"), F.sum("bytes").alias("bytes"))
    names = namespaces.select(F.col("name").alias("namespace")).union(datasets.select("namespace")).distinct()
    return names.join(agg, "namespace", "left").select(
        "namespace", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_datasets", "n_records", "bytes")])


def disk_bytes_by_partition(spark: SparkSession, table_path: str, partition_col: str = "dataset_id") -> DataFrame:
    """On-disk bytes of a table partitioned by ``partition_col``, from a file listing."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path).select("path", "length"))
    key = F.regexp_extract("path", rf"{partition_col}=([^/]+)/", 1)
    return files.where(key != "").groupBy(key.alias(partition_col)).agg(F.sum("length").alias("disk_bytes"))
