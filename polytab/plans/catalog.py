"""Jobs: catalog reports, field lists, storage, graph links and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.operators import graph, merges, storage
from polytab.operators.catalog import view_name, with_catalog_columns
from polytab.operators.columns import column_names
from polytab.plans._io import new_collection, write_and_read, write_table
from polytab.tables import Tables

ROW_LAYOUTS = ("tab-aoa", "tab-aoo")

# The same results in SQL over the raw tables (DuckDB dialect), as checks.
DROP_DATASET_SQL = """
SELECT record_id, dataset_id FROM records
WHERE dataset_id NOT IN (SELECT dataset_id FROM datasets WHERE NOT is_canonic)
"""

RECORDS_DEDUPE_LATEST_SQL = """
SELECT dataset_id, part_id, row_no,
       arg_max(record_id, (loaded_at, record_id)) AS record_id, arg_max(j, (loaded_at, record_id)) AS j
FROM records GROUP BY dataset_id, part_id, row_no
"""

STORAGE_BY_NAMESPACE_SQL = """
WITH ds AS (
  SELECT d.dataset_id, d.namespace, count(r.record_id) AS n, coalesce(sum(strlen(coalesce(r.j, ''))), 0) AS b
  FROM datasets d LEFT JOIN records r USING (dataset_id) GROUP BY d.dataset_id, d.namespace),
names AS (SELECT name AS namespace FROM namespace_list UNION SELECT namespace FROM datasets)
SELECT names.namespace, count(ds.dataset_id)::BIGINT AS n_datasets, coalesce(sum(ds.n), 0)::BIGINT AS n_records,
       coalesce(sum(ds.b), 0)::BIGINT AS bytes
FROM names LEFT JOIN ds USING (namespace) GROUP BY names.namespace
"""


def _row_counts(records: DataFrame) -> DataFrame:
    """Per dataset: records, and summed element counts of records holding a JSON array."""
    return records.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("_n_records"),
        F.sum(F.json_array_length("j")).alias("_n_elements"))


def summary(records: DataFrame, datasets: DataFrame) -> DataFrame:
    cat = with_catalog_columns(datasets)
    joined = cat.join(_row_counts(records), "dataset_id", "left")
    n_rows = F.when(F.col("jtd").isin(*ROW_LAYOUTS), F.col("_n_elements")).otherwise(F.col("_n_records"))
    return joined.select("dataset_id", "urn", "namespace", "pkey", "jtd", "n_cols",
                         F.coalesce(n_rows, F.lit(0)).cast("bigint").alias("n_rows"), "lang")


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset's URN, key, layout, column and row counts, by URN."""
    t = Tables(spark, folder)
    return summary(t.records, t.datasets).drop("lang").orderBy("urn", "dataset_id")


def catalog_summary_json(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog summary plus language as one JSON array (nulls kept)."""
    t = Tables(spark, folder)
    s = summary(t.records, t.datasets)
    items = F.array_sort(F.collect_list(F.struct(
        F.col("urn").alias("_k1"), F.col("dataset_id").alias("_k2"),
        F.struct(F.col("dataset_id").alias("id"), "urn", "pkey", "jtd", "n_cols", "n_rows", "lang").alias("v"))))
    return s.agg(F.to_json(F.transform(items, lambda x: x["v"]), {"ignoreNullFields": "false"}).alias("summary"))


def _fields(datasets: DataFrame) -> DataFrame:
    cat = with_catalog_columns(datasets)
    return cat.select("dataset_id", "urn", F.posexplode("fields").alias("pos", "f")).select(
        "dataset_id", "urn", F.col("pos").cast("int"), F.col("f.name").alias("field_name"),
        F.col("f.type").alias("field_type"), F.col("f.description").alias("field_desc"))


def catalog_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per declared field of every dataset."""
    return _fields(Tables(spark, folder).datasets)


def catalog_fields_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's field list as one JSON document."""
    cat = with_catalog_columns(Tables(spark, folder).datasets)
    doc = F.struct(
        F.struct(F.col("dataset_id").alias("id"), "urn").alias("dataset"),
        F.transform("fields", lambda f: F.struct(f["name"].alias("field_name"), f["type"].alias("field_type"),
                                                 f["description"].alias("field_desc"))).alias("fields"))
    return cat.select("dataset_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def storage_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Records and logical bytes per dataset, with a readable size."""
    t = Tables(spark, folder)
    return storage.storage_by_dataset(t.records, t.datasets)


def storage_on_disk(spark: SparkSession, folder: str) -> DataFrame:
    """On-disk bytes per dataset of the unified table written partitioned by dataset."""
    t = Tables(spark, folder)
    path = write_table(spark, t.records, "unified", ["dataset_id"])
    disk = storage.disk_bytes_by_partition(spark, path).select(F.col("dataset_id").cast("bigint"), "disk_bytes")
    return storage.storage_by_dataset(t.records, t.datasets).join(disk, "dataset_id", "left")


def storage_by_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset counts, records and bytes per namespace."""
    t = Tables(spark, folder)
    return storage.storage_by_namespace(t.records, t.datasets, t.namespace_list)


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Safe, unique column identifiers for every dataset field."""
    cat = with_catalog_columns(Tables(spark, folder).datasets).where(F.col("fields").isNotNull())
    named = cat.select("dataset_id", F.arrays_zip(F.col("field_names").alias("field_name"),
                                                  column_names(F.col("field_names")).alias("column_name")).alias("z"))
    return named.select("dataset_id", F.posexplode("z").alias("pos", "c")).select(
        "dataset_id", F.col("pos").cast("int"), "c.field_name", "c.column_name")


def lineage_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root dataset and depth of each dataset's derivation chain."""
    return graph.follow_to_root(Tables(spark, folder).datasets)


def type_family_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Families of datasets connected through same-types declarations."""
    return graph.connected_components(Tables(spark, folder).datasets)


def merge_into(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each dataset into the one it declares the same types as, or report the mismatch."""
    t = Tables(spark, folder)
    pairs = merges.merge_pairs(t.datasets)
    counts = t.records.groupBy(F.col("dataset_id").alias("source_id")).agg(F.count(F.lit(1)).alias("_n"))
    moved = merges.final_moves(pairs.where(F.col("status") == "merged").select("source_id", "into_id"))
    new_records = merges.move_records(t.records, moved)
    write_table(spark, new_records, "unified_merged", sort_by=["dataset_id"])
    write_table(spark, t.datasets.join(moved.select(F.col("source_id").alias("dataset_id")), "dataset_id", "left_anti"),
                "catalog_merged")
    gone = t.datasets.join(moved.select(F.col("source_id").alias("dataset_id")), "dataset_id", "left_semi")
    for row in gone.select(view_name(F.col("namespace"), F.col("name")).alias("v")).collect():
        spark.catalog.dropTempView(row["v"])
    out = pairs.join(counts, "source_id", "left").select(
        "source_id", "into_id", "status",
        F.when(F.col("status") == "merged", F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_moved"))
    return out


def merge_many_into(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all sources of each target at once, or none of them."""
    t = Tables(spark, folder)
    groups = merges.merge_groups(t.datasets)
    merged = groups.where(F.col("status") == "merged").select("into_id", F.explode("sources").alias("source_id"))
    moved = merges.final_moves(merged.select("source_id", "into_id"))
    write_table(spark, merges.move_records(t.records, moved), "unified_merged", sort_by=["dataset_id"])
    write_table(spark, t.datasets.join(moved.select(F.col("source_id").alias("dataset_id")), "dataset_id", "left_anti"),
                "catalog_merged")
    counts = t.records.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    own = groups.join(counts.withColumnRenamed("dataset_id", "into_id"), "into_id", "left") \
        .select("into_id", F.coalesce("_n", F.lit(0)).alias("_own"))
    incoming = merged.join(counts.withColumnRenamed("dataset_id", "source_id"), "source_id", "left") \
        .groupBy("into_id").agg(F.sum(F.coalesce("_n", F.lit(0))).alias("_in"))
    return (groups.join(own, "into_id").join(incoming, "into_id", "left")
            .select("into_id", "n_sources", "status",
                    (F.col("_own") + F.coalesce("_in", F.lit(0))).cast("bigint").alias("rows_after")))


def merge_to_new(spark: SparkSession, folder: str) -> DataFrame:
    """Copy each target and its type-compatible sources into a new ``<name>_merged`` dataset."""
    t = Tables(spark, folder)
    members = merges.compatible_copies(t.datasets)
    copies = t.records.join(members.withColumnRenamed("member_id", "dataset_id"), "dataset_id")
    out = copies.select("new_urn", "record_id", "source_urn")
    entries = t.datasets.join(members.select(F.col("into_id").alias("dataset_id"), "new_urn").distinct(), "dataset_id").select(
        F.col("new_urn").alias("source"), "namespace", F.concat("name", F.lit("_merged")).alias("name"), "jtd",
        merges.with_origin_field(F.col("info")).alias("info"))
    new_collection(t, "merged").load(entries, merges.copied_rows(copies, t.datasets))
    return out


def drop_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Drop non-canonical datasets and all their records; returns the remaining records."""
    t = Tables(spark, folder)
    dropped = t.datasets.where(~F.col("is_canonic")).select("dataset_id")
    write_table(spark, t.datasets.join(dropped, "dataset_id", "left_anti"), "catalog_after_drop")
    kept = t.records.join(dropped, "dataset_id", "left_anti")
    return write_and_read(spark, kept.select("record_id", "dataset_id", "part_id", "row_no", "j", "loaded_at"),
                          "unified_after_drop", sort_by=["dataset_id"]).select("record_id", "dataset_id")


def records_dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the latest copy of each stored row (undoing repeated loads)."""
    rec = Tables(spark, folder).records
    latest = rec.groupBy("dataset_id", "part_id", "row_no").agg(
        F.max_by(F.struct("record_id", "j"), F.struct("loaded_at", "record_id")).alias("k"))
    out = latest.select("dataset_id", "part_id", "row_no", "k.record_id", "k.j")
    return write_and_read(spark, out, "unified_dedup", sort_by=["dataset_id"])
