"""Skew-safe positions: the 1-based rank of each row within its group.

A window ``row_number()`` partitioned by group puts a whole group into one
task; a dataset holding a third of all rows would then run on one core.
Instead the rows are range-partitioned on ``(group, order…)`` so a large
group spans many partitions, each partition is numbered locally, and a
small table of per-(partition, group) counts gives each partition's
starting offset. The numbered rows are materialized once (reliable
checkpoint or a written table), because range bounds come from sampling
and a second evaluation over reshuffled input could place rows
differently; both the counts and the final join read the same rows. The
order columns must identify rows uniquely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polytab.session import cut_lineage

_LOCAL_BITS = 33


def rank_within(df: DataFrame, group: list[str], order: list[str], out: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    keys = group + order
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS)))
    ordered = cut_lineage(ordered, "ranked")
    counts = ordered.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if group \
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = ordered.join(offsets.select("_pid", *group, "_offset", "_first"), ["_pid", *group])
    return (joined.withColumn(out, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .drop("_pid", "_local", "_offset", "_first"))
