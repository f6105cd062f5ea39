"""Jobs: placing entered addresses in localities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polytab.operators import places
from polytab.tables import Tables


def range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Localities whose postal ranges contain each address's postal code."""
    t = Tables(spark, folder)
    return places.range_lookup(t.addresses, t.localities)


def fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    """Address and locality pairs of the same state with names within two edits."""
    t = Tables(spark, folder)
    return places.fuzzy_match(t.addresses, t.localities)


def address_locality_match(spark: SparkSession, folder: str) -> DataFrame:
    """One locality per address, by postal code first and fuzzy name second."""
    t = Tables(spark, folder)
    return places.assign_locality(t.addresses, places.range_lookup(t.addresses, t.localities),
                                  places.fuzzy_match(t.addresses, t.localities))
