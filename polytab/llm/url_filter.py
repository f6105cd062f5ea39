"""URL rules: a blocked Bloom filter passes possible hits to an exact join.

A rule names a host and a path prefix, as ``example.com/en/``, and fits the host and all its subdomains. A URL has
one key for each of its host's suffixes and each listed path length. The filter's blocks are rows of a table, so a
list of any size is probed by an equi-join; only keys that pass it reach the join with the list itself.

Each host and beginning of a path is judged once. Where one has many URLs, they get its verdict in many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 4
BITS_PER_RULE = 16
#: A host and beginning of a path with at least one of so many URLs is dealt over ``SALTS`` tasks. There can't be more of
#: these than this number, so they are broadcast.
BUSY_PARTS = 1000
SALTS = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _lanes(key: Column) -> list[Column]:
    """One set bit in each 64-bit lane of the key's block."""
    bits = F.xxhash64(F.lit("lanes"), key)
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(LANES)]


def bloom_blocks(keys: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """The filter as rows: a block number and its lanes ``lane0`` to ``lane3``."""
    return (keys.select(_block(F.col(key), n_blocks).alias("block"),
                        *[bit.alias(f"lane{i}") for i, bit in enumerate(_lanes(F.col(key)))])
            .groupBy("block").agg(*[F.bit_or(f"lane{i}").alias(f"lane{i}") for i in range(LANES)]))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of the longest fitting rule for every row of ``urls``.

    ``rules`` has ``rule`` (host and path prefix) and ``verdict``. Returns ``id_col, host, path, rule, verdict``,
    one row per input row, repeated rows included. Without a fitting rule, and with an empty rule table, ``rule`` is
    null and the verdict ``allow``. Of rules that are listed twice, the alphabetically last verdict counts
    (``block`` before ``allow``); rows with a null rule or verdict are ignored.
    """
    listed = (rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("rule_verdict"))
              .where(F.col("rule_verdict").isNotNull())
              .withColumn("at", F.locate("/", F.concat("rule", F.lit("/")))))
    lengths = [r[0] for r in listed.select((F.length("rule") - F.col("at") + 1).alias("n")).distinct().collect()]
    n_blocks = listed.count() * BITS_PER_RULE // (64 * LANES) + 1

    host, path = url_parts(F.col(url_col))
    pages = (urls.select(F.col(id_col), host.alias("host"), path.alias("path"))
             .withColumn("head", F.substring("path", 1, max(lengths, default=0))))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("head")),
                        lambda n: F.substring(F.col("head"), F.lit(1), n))
    counted = pages.groupBy("host", "head").agg(F.count(F.lit(1)).alias("n"))
    busy = F.broadcast(counted.where(F.col("n") * BUSY_PARTS >= urls.count()).select("host", "head", F.lit(True).alias("busy")))
    keys = (counted.select("host", "head")
            .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(heads))
            .withColumn("key", F.concat("suffix", "prefix"))
            .withColumn("block", _block(F.col("key"), n_blocks)))
    hit = reduce(Column.__and__, [F.col(f"lane{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(_lanes(F.col("key")))])
    possible = keys.join(bloom_blocks(listed, "rule", n_blocks), "block").where(hit)
    found = (possible.join(listed, possible["key"] == listed["rule"])
             .groupBy("host", "head")
             .agg(F.max(F.struct(F.length("rule").alias("n"), F.length("suffix").alias("host_length"),
                                 "rule", "rule_verdict")).alias("best")))
    salt = F.when(F.col("busy"), F.pmod(F.xxhash64(id_col, "path"), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = pages.join(busy, ["host", "head"], "left").withColumn("salt", salt)
    verdicts = found.join(busy, ["host", "head"], "left").select("host", "head", "best", F.explode(salts).alias("salt"))
    return (dealt.join(verdicts, ["host", "head", "salt"], "left")
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict")))
