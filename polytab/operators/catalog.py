"""Catalog entries: names, URNs, field lists and keys derived from descriptors.

The catalog (``datasets``) holds one row per dataset with its resource
descriptor as JSON text in ``info``. Everything here is a projection over
that small table; joins to the large unified table let Spark broadcast it
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.functions.packed import json_kind
from polytab.functions.text import normalize_terms, slugify

FIELD_STRUCT = "array<struct<name:string,type:string,description:string>>"


def make_urn(namespace: Column, name: Column) -> Column:
    """``namespace:uname``, or bare ``uname`` in the default namespace ``''``."""
    ns = F.lower(namespace)
    uname = normalize_terms(name)
    return F.when(ns == "", uname).otherwise(F.concat(ns, F.lit(":"), uname))


def key_list(value: Column) -> Column:
    """A JSON key given as a string or a list, as ``array<string>``."""
    return (F.when(json_kind(value) == "string", F.array(value.cast("string")))
            .when(json_kind(value) == "array", F.try_variant_get(value, "$", "array<string>")))


def resource_fields(info_v: Column) -> Column:
    return F.try_variant_get(info_v, "$.schema.fields", FIELD_STRUCT)


def primary_key(info_v: Column) -> Column:
    """Resource ``primaryKey``, else ``schema.primaryKey``; absent gives null."""
    return F.coalesce(key_list(F.try_variant_get(info_v, "$.primaryKey", "variant")),
                      key_list(F.try_variant_get(info_v, "$.schema.primaryKey", "variant")))


def with_catalog_columns(datasets: DataFrame) -> DataFrame:
    """Add parsed descriptor columns to ``datasets``.

    Adds ``urn``, ``fields`` (name, type, description), ``field_names``,
    ``field_types`` (a missing type read as ``string``), ``n_cols``,
    ``pk`` (list), ``pkey`` (``/``-joined) and ``lang``.
    """
    info_v = F.try_parse_json(F.col("info"))
    fields = resource_fields(info_v)
    return (datasets
            .withColumn("_info", info_v)
            .withColumn("urn", make_urn(F.col("namespace"), F.col("name")))
            .withColumn("fields", fields)
            .withColumn("field_names", F.transform(F.col("fields"), lambda f: f["name"]))
            .withColumn("field_types", F.transform(F.col("fields"),
                                                   lambda f: F.coalesce(f["type"], F.lit("string"))))
            .withColumn("n_cols", F.coalesce(F.size(F.col("fields")), F.lit(0)).cast("int"))
            .withColumn("pk", primary_key(F.col("_info")))
            .withColumn("pkey", F.array_join(F.col("pk"), "/"))
            .withColumn("lang", F.try_variant_get(F.col("_info"), "$.lang", "string"))
            .drop("_info"))


NUMERIC_TYPES = ("integer", "year", "number")


def common_type(a: Column, b: Column) -> Column:
    """The narrowest field type that reads all values of both: a number type for two of them, else ``string``."""
    both_numeric = a.isin(*NUMERIC_TYPES) & b.isin(*NUMERIC_TYPES)
    return (F.when(a == b, a).when(both_numeric, F.when((a == "number") | (b == "number"), "number").otherwise("integer"))
            .otherwise("string"))


def with_field_types(info: Column, types: Column) -> Column:
    """A descriptor (JSON text) with other field types, by position; all else in it stays."""
    def entries(value: Column) -> Column:
        return F.try_variant_get(value, "$", "map<string,variant>")

    def put(members: Column, key: str, value: Column) -> Column:
        return F.map_concat(F.map_filter(members, lambda k, _: k != key), F.create_map(F.lit(key), value))

    top = entries(F.try_parse_json(info))
    schema = entries(F.try_element_at(top, F.lit("schema")))
    fields = F.try_variant_get(F.try_element_at(schema, F.lit("fields")), "$", "array<map<string,variant>>")
    typed = F.transform(fields, lambda f, i: put(f, "type", F.get(types, i).cast("variant")))
    return F.to_json(F.to_variant_object(put(top, "schema", F.to_variant_object(put(schema, "fields", F.to_variant_object(typed))))))


def view_name(namespace: Column, name: Column) -> Column:
    """Temp-view name ``vw_<ns>__<uname>`` (``vw_<uname>`` in the default namespace)."""
    ns = slugify(F.lower(namespace))
    uname = slugify(normalize_terms(name))
    return F.when(ns == "", F.concat(F.lit("vw_"), uname)).otherwise(
        F.concat(F.lit("vw_"), ns, F.lit("__"), uname))
