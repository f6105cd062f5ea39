"""Array helpers over array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def array_tail(col: Column) -> Column:
    """Drop the first element; one element or none gives ``[]``."""
    return F.when(col.isNotNull(), F.slice(col, 2, F.greatest(F.size(col) - 1, F.lit(0))))


def array_distinct_sorted(col: Column, ignore_nulls: bool = False) -> Column:
    """Distinct values in binary order, one null last unless ignored; empty gives null."""
    out = F.array_sort(F.array_distinct(col))
    if ignore_nulls:
        out = F.array_compact(out)
    return _null_if_empty(out)


def array_index_map(col: Column) -> Column:
    """Map each distinct non-null value to the 1-based position of its last occurrence."""
    keys = F.array_compact(F.array_distinct(col))
    entries = F.transform(
        keys, lambda x: F.struct(
            x.alias("key"),
            (F.size(col) - F.array_position(F.reverse(col), x) + 1).cast("int").alias("value")))
    return F.when(F.size(keys) > 0, F.map_from_entries(entries))


def json_array_to_text(variant_col: Column) -> Column:
    """Elements of a JSON array (variant) as texts; JSON null stays null, empty gives null."""
    arr = F.try_variant_get(variant_col, "$", "array<string>")
    return _null_if_empty(arr)
