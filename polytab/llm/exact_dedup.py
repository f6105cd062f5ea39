"""Exact deduplication of a new batch against published, immutable snapshots.

A snapshot's text digests are dealt to buckets, and each bucket gets a static filter. The digests of a new batch are
first grouped among themselves, then screened by the filters. Only digests that pass are looked up in the snapshot's
exact buckets, and what is found there is confirmed by comparing the texts' bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.llm import fuse_filter
from polytab.llm.text import SPACE, stored

#: Digests for each filter; a filter then takes about half a megabyte.
KEYS_PER_FILTER = 1 << 19


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty. Texts equal in this form are copies."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, digest`` of every row: SHA-256 of the normal text."""
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(normal_text(F.col(text_col)), 256)).alias("digest"))


def _groups(digests: DataFrame, n_buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return (digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
            .withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(n_buckets)).cast("int")))


def build_filters(groups: DataFrame) -> DataFrame:
    """``bucket, filter``: one static filter for each bucket of a snapshot's digests."""
    def build(rows: pa.Table) -> pa.Table:
        keys = np.unique(rows["key"].to_numpy().view(np.uint64))
        return pa.table({"bucket": rows["bucket"][:1], "filter": pa.array([fuse_filter.build(keys)], pa.binary())})
    return groups.select("bucket", "key").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The keys of ``groups`` that the snapshot may hold."""
    def test(rows: pa.Table, found: pa.Table) -> pa.Table:
        keys = np.unique(rows["key"].to_numpy())
        hit = (fuse_filter.may_contain(found["filter"][0].as_py(), keys.view(np.uint64)) if found.num_rows
               else np.zeros(len(keys), bool))
        return pa.table({"key": keys[hit]})
    return (groups.select("bucket", "key").groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInArrow(test, "key long"))


def _texts_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``digest, text`` of the documents with these ids.

    The digest is computed again from the text, so that only ids are sent to the documents. Ids are small enough to be
    broadcast for far more documents than digests are; beyond that the texts are shuffled once.
    """
    found = docs.join(ids.toDF(id_col), id_col, "left_semi").select(normal_text(F.col(text_col)).alias("text"))
    return found.select(F.unhex(F.sha2("text", 256)).alias("digest"), "text")


def deduplicate(snapshot: DataFrame, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, keep_id, group_size, kept, text_sha256`` for every row of ``snapshot`` and ``batch``.

    Texts are equal if they are identical once each run of white space is one space; null counts as empty. Of equal
    texts the snapshot's smallest id stays, or the batch's if the snapshot has none. ``group_size`` counts both
    tables. Rows that repeat an id are all counted and share its ``kept``. Either table may be empty.
    """
    old = stored(text_digests(snapshot, id_col, text_col), "digests-old")
    new = stored(text_digests(batch, id_col, text_col), "digests-new")
    n_buckets = max(old.count(), new.count()) // KEYS_PER_FILTER + 1
    published = stored(_groups(old, n_buckets), "groups-old")
    incoming = stored(_groups(new, n_buckets), "groups-new")

    possible = screen(incoming, build_filters(published))
    met = (incoming.join(possible, "key", "left_semi").select("digest", F.col("first_id").alias("new_id"))
           .join(published.select("digest", F.col("first_id").alias("old_id")), "digest"))
    met = stored(met, "digests-met")
    same = (_texts_of(batch, met.select("new_id"), id_col, text_col).withColumnRenamed("text", "new_text")
            .join(_texts_of(snapshot, met.select("old_id"), id_col, text_col), "digest")
            .where("new_text = text").select("digest", F.lit(True).alias("same")).distinct())

    groups = (published.select("digest", "first_id", "n", F.lit(0).alias("age"))
              .union(incoming.select("digest", "first_id", "n", F.lit(1).alias("age")))
              .join(same, "digest", "left")
              .groupBy("digest", F.when(F.col("same"), 0).otherwise(F.col("age")).alias("own"))
              .agg(F.min_by("first_id", "age").alias("keep_id"), F.sum("n").alias("group_size")))
    rows = old.withColumn("own", F.lit(0)).union(new.join(same, "digest", "left").select(
        "id", "digest", F.when(F.col("same"), 0).otherwise(1).alias("own")))
    return (rows.join(groups, ["digest", "own"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
