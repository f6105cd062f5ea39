"""Loading datasets into a collection: ids, views, modes, restarts, and what each load job adds."""

import json

import pytest
from pyspark.sql import functions as F

from polytab.plans import _io, catalog
from polytab.tables import Tables

INFO = json.dumps({"name": "Towns", "schema": {"fields": [{"name": "id", "type": "integer"}, {"name": "town"}]}})
ENTRY = "source string, namespace string, name string, jtd string, info string"
ROW = "source string, part_id int, row_no long, j string"


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


def _added(collection, source):
    return collection.datasets().where(F.col("source") == source).first()


def test_half_written_load_is_invisible(spark, tables):
    c = _io.new_collection(tables, "test")
    spark.createDataFrame([(1, 1, 1, "[]", 999)], "record_id long, part_id int, row_no long, j string, dataset_id long") \
        .write.partitionBy("dataset_id").parquet(f"{c.path}/records/load=stopped")
    assert c.records().count() == tables.records.count()
