"""Packed rows: positional JSON arrays stored as text in the unified table.

A row is parsed once into ``array<variant>``; each element keeps its JSON
kind (string, number, boolean, null, array, object). Where a JSON integer
must be told apart from a float written like ``214.0`` (which a variant
normalizes), the raw token text from :func:`raw_array` is consulted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared field types and the Spark type a typed view gives them.
TYPE_MAP = {
    "integer": "bigint",
    "year": "bigint",
    "number": "decimal(38,9)",
    "boolean": "boolean",
    "date": "date",
    "array": "array<string>",
}
DEFAULT_SPARK_TYPE = "string"
INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def parse_json(text: Column) -> Column:
    """Variant of valid JSON text, else null."""
    return F.try_parse_json(text)


def row_array(text: Column) -> Column:
    """``array<variant>`` when the text is a JSON array, else null."""
    return F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")


def raw_array(text: Column) -> Column:
    """Elements of a JSON array as raw text (numbers keep their spelling)."""
    return F.from_json(text, "array<string>")


# Leading letters of ``schema_of_variant`` for each JSON kind; any other
# schema (BIGINT, DECIMAL(p,s), DOUBLE) is a number.
_KIND_BY_SCHEMA = {"VOI": "null", "STR": "string", "BOO": "boolean", "ARR": "array", "OBJ": "object"}


def json_kind(x: Column) -> Column:
    """One of null, string, number, boolean, array, object (one schema probe per value)."""
    lookup = F.create_map(*[F.lit(v) for kv in _KIND_BY_SCHEMA.items() for v in kv])
    kind = F.coalesce(lookup[F.substring(F.schema_of_variant(x), 1, 3)], F.lit("number"))
    return F.when(x.isNull(), F.lit("null")).otherwise(kind)


def is_json_integer(x: Column, raw: Column) -> Column:
    """A JSON number written without fraction or exponent."""
    return (json_kind(x) == "number") & raw.rlike(INTEGER_TEXT)


def element_text(x: Column) -> Column:
    """Text of an element: strings unquoted, other values as JSON, null as null."""
    return x.cast("string")


def typed_element(x: Column, raw: Column, field_type: str | None) -> Column:
    """Cast one element to its declared type; a value of another kind gives null."""
    kind = json_kind(x)
    t = (field_type or "string").lower()
    if t in ("integer", "year"):
        return F.when(is_json_integer(x, raw), F.try_variant_get(x, "$", "bigint"))
    if t == "number":
        return F.when(kind == "number", F.try_variant_get(x, "$", "decimal(38,9)"))
    if t == "boolean":
        return F.when(kind == "boolean", F.try_variant_get(x, "$", "boolean"))
    if t == "date":
        s = x.cast("string")
        return F.when((kind == "string") & s.rlike(DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))
    if t == "array":
        return F.when(kind == "array", F.try_variant_get(x, "$", "array<string>"))
    return element_text(x)


def spark_type(field_type: str | None) -> str:
    return TYPE_MAP.get((field_type or "string").lower(), DEFAULT_SPARK_TYPE)


def _slice(arr: Column, ini: int, fim: int | None) -> Column:
    if ini < 0:
        raise ValueError("slice start must not be negative")
    if fim is None or fim < 0:
        length = F.greatest(F.size(arr) - ini, F.lit(0))
    else:
        length = F.lit(max(fim - ini + 1, 0))
    return F.slice(arr, ini + 1, length)


def slice_sum_float(arr: Column, ini: int = 0, fim: int | None = None) -> Column:
    """Sum of positions ``ini..fim`` (0-based, inclusive) as double.

    JSON nulls and missing positions count 0; any non-number fails the job.
    """
    def add(acc, x):
        kind = json_kind(x)
        value = (F.when(kind == "null", F.lit(0.0))
                 .when(kind == "number", F.try_variant_get(x, "$", "double"))
                 .otherwise(F.raise_error(F.lit("slice_sum_float: non-numeric value in slice")).cast("double")))
        return acc + value
    return F.when(arr.isNotNull(), F.aggregate(_slice(arr, ini, fim), F.lit(0.0), add))


def slice_sum_int(arr: Column, raw: Column, ini: int = 0, fim: int | None = None) -> Column:
    """Sum of positions ``ini..fim`` as bigint; a fraction or non-number fails the job."""
    pairs = F.arrays_zip(arr.alias("v"), raw.alias("r"))

    def add(acc, p):
        x, r = p["v"], p["r"]
        kind = json_kind(x)
        value = (F.when(kind == "null", F.lit(0).cast("bigint"))
                 .when(is_json_integer(x, r), F.try_variant_get(x, "$", "bigint"))
                 .otherwise(F.raise_error(F.lit("slice_sum_int: non-integer value in slice")).cast("bigint")))
        return acc + value
    return F.when(arr.isNotNull(), F.aggregate(_slice(pairs, ini, fim), F.lit(0).cast("bigint"), add))
