"""Small pieces that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.session import new_output_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
#: ``bytes.split()`` separates at exactly these, which the Python side of the operators relies on.
SPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared working folder and read it back.

    Later stages then neither recompute it nor depend on the executors that made it.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """Array of the words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]
