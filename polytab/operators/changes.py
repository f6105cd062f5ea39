"""Differences between successive loads of keyed datasets, and the history of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polytab.functions import json_text
from polytab.operators.catalog import with_catalog_columns


def keyed_rows(loads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Readable rows of loads of datasets that declare a key among their fields.

    Adds ``row_values`` and ``key_value``, JSON texts that equal values share, ``is_first`` for rows of a dataset's first
    load, and ``next_no``, the number of its next load.
    """
    catalog = _keyed_datasets(datasets)
    order = Window.partitionBy("dataset_id").orderBy("load_no")
    steps = (loads.select("dataset_id", "load_no").distinct()
             .select("dataset_id", "load_no", F.lag("load_no").over(order).isNull().alias("is_first"),
                     F.row_number().over(order).alias("load_place"), F.lead("load_no").over(order).alias("next_no")))
    row = F.when(json_text.is_kind(F.col("j"), "["), json_text.elements(F.col("j")))
    values = F.transform("field_names", lambda _, i: json_text.comparable(F.get("row", i)))
    key = F.transform("pk", lambda k: F.get("row_values", (F.array_position("field_names", k) - 1).cast("int")))
    return (loads.join(catalog, "dataset_id").join(steps, ["dataset_id", "load_no"])
            .withColumn("row", F.explode(F.filter(F.array(row), lambda r: r.isNotNull())))
            .withColumn("row_values", F.explode(F.array(values)))
            .withColumn("key_value", F.concat(F.lit("["), F.array_join(key, ","), F.lit("]"))))


def _keyed_datasets(datasets: DataFrame) -> DataFrame:
    return with_catalog_columns(datasets).select("dataset_id", "field_names", "pk").where(
        (F.size("pk") > 0) & F.forall("pk", lambda k: F.array_contains("field_names", k)))


def load_changes(loads: DataFrame, datasets: DataFrame) -> DataFrame:
    """Keys added, removed or changed from each load of a dataset to its next.

    Every row takes part twice, as the state after its own load and as the state before the next one. Both meet in one
    grouping by key, which a large dataset spreads over all tasks.
    """
    rows = keyed_rows(loads, datasets)
    after = F.when(~F.col("is_first"), F.struct("load_no", F.lit(True).alias("is_after")))
    before = F.when(F.col("next_no").isNotNull(), F.struct(F.col("next_no").alias("load_no"), F.lit(False).alias("is_after")))
    states = rows.select("dataset_id", "key_value", "row_values", F.struct("row_no", "load_row_id").alias("place"),
                         F.inline(F.array_compact(F.array(after, before))))

    def last(side: Column) -> Column:
        return F.max_by(F.when(side, F.col("row_values")), F.when(side, F.col("place")))

    pairs = states.groupBy("dataset_id", "load_no", "key_value").agg(
        last(F.col("is_after")).alias("new"), last(~F.col("is_after")).alias("old")).where("NOT new <=> old")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.filter("field_names", lambda name, i: F.get("new", i) != F.get("old", i))
    return (pairs.join(_keyed_datasets(datasets), "dataset_id").withColumn("change", change)
            .select("dataset_id", "load_no", "key_value", "change",
                    F.when(F.col("change") == "changed", differing).alias("changed_fields")))


def row_versions(loads: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset_id, key_value, valid_from, valid_to, row_value``: each state of a key, with the loads in which it held.

    A version lasts while successive loads have equal values for the key. ``valid_to`` is the first load without it, null
    while it holds. A key that goes and comes back starts a new version.
    """
    states = keyed_rows(loads, datasets).groupBy("dataset_id", "key_value", "load_place", "load_no", "next_no").agg(
        F.max_by("row_values", F.struct("row_no", "load_row_id")).alias("row_values"))
    by_key = Window.partitionBy("dataset_id", "key_value").orderBy("load_place")
    goes_on = (F.lag("load_place").over(by_key) == F.col("load_place") - 1) & (F.lag("row_values").over(by_key) == F.col("row_values"))
    runs = states.withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_run", F.sum("_starts").over(by_key))
    return (runs.groupBy("dataset_id", "key_value", "_run")
            .agg(F.min("load_no").alias("valid_from"), F.max_by("next_no", "load_place").alias("valid_to"),
                 F.first("row_values").alias("_values"))
            .select("dataset_id", "key_value", "valid_from", "valid_to",
                    F.concat(F.lit("["), F.array_join("_values", ","), F.lit("]")).alias("row_value")))


def namespace_languages(namespaces: DataFrame, datasets: DataFrame) -> DataFrame:
    """Datasets per namespace and declared language, beside the namespace's default language."""
    listed = namespaces.groupBy(F.col("name").alias("namespace")).agg(F.min_by("dft_lang", "ns_id").alias("dft_lang"))
    used = with_catalog_columns(datasets).groupBy("namespace", "lang").agg(F.count(F.lit(1)).alias("n_datasets"))
    return listed.join(used, "namespace", "full").select(
        "namespace", "dft_lang", "lang", F.coalesce("n_datasets", F.lit(0)).cast("long").alias("n_datasets"),
        (F.col("lang") == F.col("dft_lang")).alias("is_default"))
