"""Field types over successive loads of a dataset: a type that no longer fits its values widens, and never narrows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polytab.functions import json_text
from polytab.functions.packed import DATE_TEXT, DATETIME_TEXT
from polytab.operators.catalog import with_catalog_columns

#: Types that a field can only have at first; whatever doesn't fit them makes it a number or a string.
CHECKED_TYPES = ("integer", "year", "number", "boolean", "date", "datetime", "array")


def _fits(value: Column) -> Column:
    """For each checked type, whether a JSON value fits it; numbers count by value, so 12.0 is an integer."""
    text = json_text.plain_text(value)
    is_text, is_number = value.startswith('"'), json_text.is_number(value)
    whole = is_number & json_text.plain_number(value).rlike("^-?[0-9]+$")
    day = is_text & text.rlike(DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    moment = is_text & text.rlike(DATETIME_TEXT) & F.try_to_timestamp(
        F.regexp_replace(F.substring(text, 1, 19), " ", "T"), F.lit("yyyy-MM-dd'T'HH:mm[:ss]")).isNotNull()
    fits = (whole, whole, is_number, value.isin("true", "false"), day, moment, value.startswith("["))
    return F.create_map(*[x for t, ok in zip(CHECKED_TYPES, fits) for x in (F.lit(t), ok)])


def evolve_types(loads: DataFrame, datasets: DataFrame) -> DataFrame:
    """``dataset_id, load_no, pos, type_before, type_after, n_misfits`` for every load and declared field.

    Types start as declared. Integers widen to ``number`` if all of a load's values are numbers; everything else widens to
    ``string``, which fits all. Rows that aren't arrays are left out; nulls fit every type.
    """
    fields = with_catalog_columns(datasets).select("dataset_id", F.posexplode("field_types").alias("pos", "field_type"))
    rows = loads.select("dataset_id", "load_no", "j").where(json_text.is_kind(F.col("j"), "["))
    values = rows.select("dataset_id", "load_no", F.posexplode(json_text.elements(F.col("j"))).alias("pos", "value")) \
        .where("value != 'null'").withColumn("_fits", F.explode(F.array(_fits(F.col("value")))))
    misfits = values.groupBy("dataset_id", "load_no", "pos").agg(
        *[F.count_if(~F.col("_fits")[t]).alias(t) for t in CHECKED_TYPES])
    counts = F.create_map(*[x for t in CHECKED_TYPES for x in (F.lit(t), F.coalesce(t, F.lit(0)))])
    steps = (loads.select("dataset_id", "load_no").distinct().join(fields, "dataset_id")
             .join(misfits, ["dataset_id", "load_no", "pos"], "left").withColumn("_misfits", counts))

    # A field passes through three types at most: its own, number, string. The first load that breaks one is found by
    # a running minimum, so no field's loads have to be walked through one by one.
    def bad(field_type: Column) -> Column:
        return F.coalesce(F.try_element_at("_misfits", field_type), F.lit(0))

    until_now = Window.partitionBy("dataset_id", "pos").orderBy("load_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("dataset_id", "pos").orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    declared = F.lower("field_type")
    numeric = declared.isin("integer", "year")
    breaks = F.when(bad(declared) > 0, F.when(numeric & (bad(F.lit("number")) == 0), 1).otherwise(2)).otherwise(0)
    # a number field, once widened, breaks at the first value that is no number
    late = F.when(numeric & (bad(F.lit("number")) > 0), 2).otherwise(0)
    steps = steps.withColumn("_level", F.greatest(breaks, late))

    def type_at(window) -> Column:
        level = F.coalesce(F.max("_level").over(window), F.lit(0))
        return F.when(level == 0, F.col("field_type")).when(level == 1, "number").otherwise("string")

    out = steps.withColumn("type_before", type_at(before)).withColumn("type_after", type_at(until_now))
    return out.select("dataset_id", "load_no", "pos", "type_before", "type_after",
                      bad(F.lower("type_before")).cast("long").alias("n_misfits"))
