"""Placing addresses: postal range lookup, fuzzy name matching and their combination."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.functions.ranges import valid_ranges
from polytab.functions.unicode import nfc

MAX_POSTAL_DIGITS = 8
MAX_DISTANCE = 2


def postal_value(code: Column) -> Column:
    """Postal code trimmed, hyphens deleted, as an integer when 1 to 8 digits remain."""
    digits = F.translate(F.trim(code), "-", "")
    return F.when(digits.rlike(rf"^[0-9]{{1,{MAX_POSTAL_DIGITS}}}$"), digits.cast("bigint"))


def locality_intervals(localities: DataFrame) -> DataFrame:
    return (localities.select("locality_id", F.explode(valid_ranges(F.col("postal_ranges"))).alias("r"))
            .select("locality_id", "r.lo", "r.hi"))


def bucket_width(intervals: DataFrame) -> int:
    """A power of two near the 90th percentile interval width.

    Most intervals then cover one or two buckets; the rare wide ones cover
    more, which keeps the bucket equi-join exact without a range join.
    """
    row = intervals.agg(F.percentile_approx(F.col("hi") - F.col("lo"), 0.9).alias("w")).collect()
    w = row[0]["w"] if row and row[0]["w"] else 1
    return 1 << max(0, int(math.ceil(math.log2(max(w, 1)))))


def range_lookup(addresses: DataFrame, localities: DataFrame) -> DataFrame:
    """Localities whose half-open postal intervals contain each address's postal value.

    Intervals are cut into fixed-width buckets and equi-joined with the
    address's bucket, then filtered exactly; addresses without a value or a
    match keep one row with a null locality.
    """
    iv = (locality_intervals(localities)
          .withColumn("lo", F.greatest("lo", F.lit(0))).withColumn("hi", F.least("hi", F.lit(10 ** MAX_POSTAL_DIGITS)))
          .where("lo < hi"))
    width = bucket_width(iv)
    buckets = iv.select("locality_id", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))).alias("b"))
    addr = addresses.select("address_id", postal_value(F.col("postal_code")).alias("postal_value"))
    probe = addr.where(F.col("postal_value").isNotNull()).withColumn("b", F.floor(F.col("postal_value") / width))
    hits = (probe.join(buckets, "b")
            .where((F.col("lo") <= F.col("postal_value")) & (F.col("postal_value") < F.col("hi")))
            .select("address_id", "locality_id").distinct())
    return addr.join(hits, "address_id", "left").select("address_id", "postal_value", "locality_id")


def comparable_name(name: Column) -> Column:
    """NFC, trimmed and lower-cased; accents kept."""
    return F.lower(F.trim(nfc(name)))


def _piece(name: str, length: str, i: int, shift: int, pieces: int) -> str:
    """Piece ``i`` of a text of the given length cut into ``pieces``, read from ``name`` moved by ``shift``; null
    where that lies outside of ``name``."""
    start, end = f"({i} * {length} div {pieces} + {shift})", f"({i + 1} * {length} div {pieces} + {shift})"
    return (f"CASE WHEN {length} >= {pieces} AND {start} >= 0 AND {end} <= char_length({name}) THEN "
            f"struct(int({length}) AS length, {i} AS i, substring({name}, int({start} + 1), int({end} - {start})) AS piece) END")


def _short(length: str, pieces: int) -> str:
    """One block for each length too short to be cut."""
    return f"CASE WHEN {length} BETWEEN 0 AND {pieces - 1} THEN struct(int({length}) AS length, -1 AS i, '' AS piece) END"


def name_pieces(name: str, max_distance: int) -> Column:
    """Blocks of a stored name: its ``max_distance + 1`` pieces."""
    n, length = max_distance + 1, f"char_length({name})"
    return F.array_compact(F.array(*map(F.expr, [_short(length, n), *(_piece(name, length, i, 0, n) for i in range(n))])))


def pieces_within_reach(name: str, max_distance: int) -> Column:
    """Blocks that a stored name within ``max_distance`` edits of ``name`` may share with it.

    Some piece of the stored name is left whole. The edits before it move it, and those after it make up the rest of
    the difference in length, which leaves few places for it (Li et al., "Pass-Join", 2011).
    """
    k, keys = max_distance, []
    for longer in range(-k, k + 1):
        length = f"(char_length({name}) - {longer})"
        keys.append(_short(length, k + 1))
        for i in range(k + 1):
            keys += [_piece(name, length, i, shift, k + 1)
                     for shift in range(max(-i, longer - k + i), min(i, longer + k - i) + 1)]
    return F.array_distinct(F.array_compact(F.array(*map(F.expr, keys))))


def fuzzy_match(addresses: DataFrame, localities: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Address and locality pairs of the same state whose names are within ``max_distance`` edits.

    Distinct names of a state are matched first, so a name that many addresses share is compared once. Names meet
    where they share a piece, which finds every qualifying pair without comparing all names of a state.
    """
    a = (addresses.where(F.col("city_text").isNotNull() & F.col("state").isNotNull())
         .select("address_id", F.upper(F.trim("state")).alias("state"), comparable_name(F.col("city_text")).alias("a_name")))
    loc = localities.select("locality_id", "state", comparable_name(F.col("name")).alias("l_name"))
    asked = a.select("state", "a_name").distinct().select(
        "state", "a_name", F.inline(pieces_within_reach("a_name", max_distance)))
    known = loc.select("state", "l_name").distinct().select(
        "state", "l_name", F.inline(name_pieces("l_name", max_distance)))
    names = (asked.join(known, ["state", "length", "i", "piece"])
             .select("state", "a_name", "l_name", F.levenshtein("a_name", "l_name", max_distance).alias("distance"))
             .where("distance >= 0").distinct())
    return (a.join(names, ["state", "a_name"]).join(loc, ["state", "l_name"])
            .select("address_id", "locality_id", F.col("distance").cast("int")))


def assign_locality(addresses: DataFrame, postal: DataFrame, names: DataFrame) -> DataFrame:
    """One locality per address: a single postal candidate; among several, the nearest
    by name; with none, the nearest name match; else none."""
    big = F.lit(1 << 30)
    cand = postal.where(F.col("locality_id").isNotNull()).select("address_id", "locality_id").distinct()
    scored = cand.join(names, ["address_id", "locality_id"], "left")
    by_postal = scored.groupBy("address_id").agg(
        F.min(F.struct(F.coalesce("distance", big).alias("d"), F.col("locality_id").alias("id"))).alias("_p"))
    by_name = names.groupBy("address_id").agg(
        F.min(F.struct(F.col("distance").alias("d"), F.col("locality_id").alias("id"))).alias("_n"))
    out = addresses.select("address_id").join(by_postal, "address_id", "left").join(by_name, "address_id", "left")
    return out.select(
        "address_id",
        F.coalesce(F.col("_p.id"), F.col("_n.id")).alias("locality_id"),
        F.when(F.col("_p").isNotNull(), "postal").when(F.col("_n").isNotNull(), "name").otherwise("none").alias("method"))
