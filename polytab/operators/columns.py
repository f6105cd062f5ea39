"""Column naming: every dataset field gets a safe, unique identifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from polytab.functions.text import slugify


def _base_name(name: Column) -> Column:
    s = slugify(name)
    s = F.when(F.coalesce(s, F.lit("")) == "", F.lit("_")).otherwise(s)
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


def column_names(field_names: Column) -> Column:
    """``array<string>`` of unique column names for an array of field names.

    Each name is slugged and lower-cased, ``_`` is put before a leading
    digit, an empty slug becomes ``_``, and a name already taken by an
    earlier field gets ``_2``, ``_3``, ... appended.
    """
    bases = F.transform(field_names, _base_name)

    def pick(acc, x):
        candidates = F.transform(F.sequence(F.lit(1), F.size(acc) + 1),
                                 lambda k: F.when(k == 1, x).otherwise(F.concat(x, F.lit("_"), k.cast("string"))))
        free = F.get(F.filter(candidates, lambda c: ~F.array_contains(acc, c)), 0)
        return F.concat(acc, F.array(free))
    return F.aggregate(bases, F.array().cast("array<string>"), pick)
