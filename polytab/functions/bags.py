"""Bags (multisets) as ``map<string,bigint>`` columns: term to multiplicity.

Pairwise forms are map higher-order functions evaluated per row, so they
need no shuffle. Results with no entries are null, as are absent bags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_bag(text: Column) -> Column:
    """A JSON object of term to integer multiplicity; JSON null entries dropped.

    Null or unparseable text, or JSON that is not an object, is an absent
    bag (null); ``{}`` is an empty bag.
    """
    m = F.try_variant_get(F.try_parse_json(text), "$", "map<string,bigint>")
    return F.map_filter(m, lambda k, v: v.isNotNull())


def _null_if_empty(m: Column) -> Column:
    return F.when(F.size(m) > 0, m)


def cardinality(bag: Column) -> Column:
    """Sum of multiplicities; null for an absent or empty bag."""
    total = F.aggregate(F.map_values(bag), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.when(F.size(bag) > 0, total)


def contains(bag: Column, term: str) -> Column:
    """Whether the bag has an entry for the term (any multiplicity)."""
    return F.when(bag.isNotNull(), F.array_contains(F.map_keys(bag), F.lit(term)))


def scale(bag: Column, factor: int) -> Column:
    """Every multiplicity times ``factor``."""
    return _null_if_empty(F.transform_values(bag, lambda k, v: v * F.lit(factor).cast("bigint")))


def intersect(a: Column, b: Column) -> Column:
    """Lesser multiplicity of each term present in both bags."""
    zipped = F.map_zip_with(a, b, lambda k, x, y: F.when(x.isNotNull() & y.isNotNull(), F.least(x, y)))
    return _null_if_empty(F.map_filter(zipped, lambda k, v: v.isNotNull()))


def union_max(a: Column, b: Column) -> Column:
    """Greater multiplicity of each term of either bag."""
    return _null_if_empty(F.map_zip_with(a, b, lambda k, x, y: F.greatest(x, y)))


def union_sum(a: Column, b: Column) -> Column:
    """Summed multiplicity of each term of either bag."""
    return _null_if_empty(F.map_zip_with(
        a, b, lambda k, x, y: F.coalesce(x, F.lit(0).cast("bigint")) + F.coalesce(y, F.lit(0).cast("bigint"))))


def is_sub(a: Column, b: Column) -> Column:
    """No term of ``a`` occurs more often than in ``b``; an empty ``a`` is contained."""
    return F.forall(F.map_entries(a), lambda e: F.coalesce(e["value"] <= F.try_element_at(b, e["key"]), F.lit(False)))
