"""Stored values that spell their declared type as text, such as ``"0123"``, ``"yes"`` or ``"31/12/2020"``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.functions import json_text
from polytab.operators.catalog import with_catalog_columns

TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")
INTEGER_WORD, NUMBER_WORD = r"^[+-]?[0-9]+$", r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_WORD = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def mended(value: Column, field_type: Column) -> Column:
    """JSON text of the typed value that a JSON string spells, or null if it spells none."""
    text = F.regexp_replace(json_text.plain_text(value), r"(?U)^\s+|\s+$", "")
    t, word = F.lower(field_type), F.lower(text)
    digits = F.regexp_replace(text, r"^\+?(-?)0*(?=[0-9])", "$1")
    day = F.regexp_replace(text, DATE_WORD, "$3-$2-$1")
    spelled = (F.when(t.isin("integer", "year") & text.rlike(INTEGER_WORD), digits)
               .when((t == "number") & text.rlike(NUMBER_WORD), digits)
               .when((t == "boolean") & word.isin(*TRUE_WORDS), "true")
               .when((t == "boolean") & word.isin(*FALSE_WORDS), "false")
               .when((t == "date") & text.rlike(DATE_WORD) & F.try_to_date(day, "yyyy-MM-dd").isNotNull(),
                     F.concat(F.lit('"'), day, F.lit('"'))))
    return F.when(value.startswith('"'), spelled)


def mend_records(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """``records`` with their text mended, and ``mends``: ``pos, field_type, old_value, new_value`` of each change.

    Values that need no mending keep their spelling, and records without a change keep their text. Only arrays of
    datasets with one row in each record are looked at.
    """
    types = with_catalog_columns(datasets.where("jtd = 'tab-1apr'")).select("dataset_id", F.col("field_types").alias("_types"))
    rows = records.join(types, "dataset_id", "left").withColumn("_values", F.explode(F.array(
        F.when(F.col("_types").isNotNull() & json_text.is_kind(F.col("j"), "["), json_text.elements(F.col("j"))))))
    new = F.transform("_values", lambda v, i: mended(v, F.get("_types", i)))
    rows = rows.withColumn("_new", F.explode(F.array(new)))
    change = F.transform("_new", lambda v, i: F.when(v.isNotNull(), F.struct(
        i.cast("int").alias("pos"), F.get("_types", i).alias("field_type"),
        json_text.plain_text(F.get("_values", i)).alias("old_value"), v.alias("new_value"))))
    mends = F.coalesce(F.array_compact(change), F.array())
    texts = F.transform(F.arrays_zip(F.col("_new").alias("a"), F.col("_values").alias("b")), lambda z: F.coalesce(z["a"], z["b"]))
    rewritten = F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))
    return (rows.withColumn("mends", mends).withColumn("j", F.when(F.size("mends") > 0, rewritten).otherwise(F.col("j")))
            .select(*records.columns, "mends"))
