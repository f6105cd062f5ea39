"""Jobs: column helpers applied across whole tables.

Each job reads one table and projects a helper over every row; none needs
a shuffle, so they scale with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.functions import arrays, numbers, packed, ranges, text
from polytab.tables import Tables

WORLD_PLACES = 7

# The same results in SQL over the raw tables (DuckDB dialect), as checks.
TRUNCATE_TEXT_SQL = """
SELECT locality_id, CASE WHEN length(notes) > 60 THEN substring(notes, 1, 60) || '...' ELSE notes END AS short
FROM localities
"""

ARRAY_TAIL_SQL = """
SELECT locality_id, CASE WHEN alt_names IS NULL THEN NULL ELSE alt_names[2:] END AS tail FROM localities
"""


def normalize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Locality names as standard lower-case word and term sequences."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", text.normalize_terms(F.col("name")).alias("term"))


def slugify(spark: SparkSession, folder: str) -> DataFrame:
    """Locality names as safe lower-case identifiers without accents."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", text.slugify(F.col("name")).alias("slug"))


def truncate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Locality notes cut to 60 characters, the cut marked with '...'."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", text.truncate_text(F.col("notes"), 60).alias("short"))


def hash_id(spark: SparkSession, folder: str) -> DataFrame:
    """28-bit SHA-1 id of each locality label."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", text.hash_id(F.col("lex_label")).alias("h"))


def hash_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Two-digit code from each locality label's hash."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", text.hash_digits(F.col("lex_label"), 2, 2).alias("code"))


def percent(spark: SparkSession, folder: str) -> DataFrame:
    """Urban share of each locality's population, in percent to 2 decimals."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", numbers.percent(F.col("urban_pop"), F.col("population"), 2).alias("pct"))


def percent_int(spark: SparkSession, folder: str) -> DataFrame:
    """Urban share as an integer percentage; null where infinite."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", numbers.percent_int(F.col("urban_pop"), F.col("population")).alias("pct"))


def round_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Locality areas rounded in decimal to one place."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", numbers.round_decimal(F.col("area_km2"), 1).alias("area_1"))


def array_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative names without the first one."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", arrays.array_tail(F.col("alt_names")).alias("tail"))


def array_distinct_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alternative names in binary order, with and without null."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id",
                      arrays.array_distinct_sorted(F.col("alt_names")).alias("uniq"),
                      arrays.array_distinct_sorted(F.col("alt_names"), ignore_nulls=True).alias("uniq_nonnull"))


def array_index_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each alternative name mapped to the position of its last occurrence."""
    loc = Tables(spark, folder).localities
    return loc.select("locality_id", arrays.array_index_map(F.col("alt_names")).alias("idx"))


def ranges_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Postal range lists as a table of half-open integer intervals."""
    loc = Tables(spark, folder).localities
    return (loc.select("locality_id", F.explode(ranges.valid_ranges(F.col("postal_ranges"))).alias("r"))
            .select("locality_id", "r.seq", "r.lo", "r.hi"))


def ranges_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Each locality's intervals printed back as one half-open range list."""
    loc = Tables(spark, folder).localities
    out = loc.select("locality_id", ranges.print_ranges(ranges.valid_ranges(F.col("postal_ranges"))).alias("ranges_text"))
    return out.where(F.col("ranges_text").isNotNull())


def _world_place_rows(spark: SparkSession, folder: str) -> DataFrame:
    rec = Tables(spark, folder).records
    return rec.where(F.col("dataset_id") == WORLD_PLACES).select(
        "record_id", packed.row_array(F.col("j")).alias("row"), packed.raw_array(F.col("j")).alias("raw"))


def json_array_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Alternative names of world places (a JSON array cell) as text arrays."""
    rows = _world_place_rows(spark, folder)
    cell = F.get(F.col("row"), 9)
    return (rows.where(packed.json_kind(cell) == "array")
            .select("record_id", arrays.json_array_to_text(cell).alias("names")))


def slice_sum_float(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of positions 3..7 of each world place row, as double."""
    rows = _world_place_rows(spark, folder)
    return rows.select("record_id", packed.slice_sum_float(F.col("row"), 3, 7).alias("total"))


def slice_sum_int(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of positions 5..6 of each world place row, as bigint."""
    rows = _world_place_rows(spark, folder)
    return rows.select("record_id", packed.slice_sum_int(F.col("row"), F.col("raw"), 5, 6).alias("total"))
