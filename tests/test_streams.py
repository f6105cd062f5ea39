"""Streams that stop and start again with more input: nothing is lost, and nothing counts twice."""

from pyspark.sql import functions as F

from polytab.plans import streams
from polytab.plans._io import new_collection
from polytab.session import new_output_dir
from polytab.streaming.load_monitor import daily_loads, latest_totals, run_load_monitor
from polytab.tables import Tables


def _halves(df, key):
    return df.where(F.col(key) % 2 == 0).coalesce(1), df.coalesce(1)


def test_load_monitor_restart(spark, data_dir):
    records = Tables(spark, f"{data_dir}/sf0.001").records
    base = new_output_dir(spark, "monitor")
    for part in (records.where("record_id % 2 = 0"), records.where("record_id % 2 != 0")):
        part.coalesce(1).write.mode("append").parquet(f"{base}/in")
        run_load_monitor(spark, f"{base}/in", records.schema, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    key = str
    assert sorted(latest_totals(spark, f"{base}/out").collect(), key=key) == sorted(daily_loads(records).collect(), key=key)


def _as_folders(spark, data_dir, *names):
    """The named tables of the smallest folder, each a folder of several files."""
    folder = new_output_dir(spark, "tables")
    for name in names:
        getattr(Tables(spark, f"{data_dir}/sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_load_monitor_reads_tables_of_several_files(spark, data_dir):
    folder = _as_folders(spark, data_dir, "records")
    want = daily_loads(Tables(spark, folder).records).collect()
    assert len(want) > 0
    for tables in (folder, f"{data_dir}/sf0.001"):
        assert sorted(streams.load_monitor_stream(spark, tables).collect(), key=str) == sorted(want, key=str)
