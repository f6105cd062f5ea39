"""Group forms of the bag algebra: one result per group of bags.

Bags are exploded to long form ``(group…, term, m)`` and combined with
``groupBy`` aggregates. Spark aggregates partially on the map side before
the shuffle, so a group holding a third of all bags still shuffles at most
one row per term and map task; no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_bags(bags: DataFrame, bag_col: str = "bag", keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form: one row per entry of each present bag (``term``, ``m``)."""
    return bags.select(*keep, F.explode(F.col(bag_col)).alias("term", "m"))


def intersect_all(bags: DataFrame, group: str = "owner") -> DataFrame:
    """Terms found in every bag of the group, with their least multiplicity."""
    present = bags.where(F.col("bag").isNotNull())
    n_bags = present.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    per_term = (explode_bags(present, keep=(group,))
                .groupBy(group, "term").agg(F.min("m").alias("m"), F.count(F.lit(1)).alias("_k")))
    return (per_term.join(n_bags, group)
            .where(F.col("_k") == F.col("_n")).select(group, "term", "m"))


def union_all(bags: DataFrame, group: str = "owner") -> DataFrame:
    """Greatest multiplicity of each term among the group's bags."""
    return (explode_bags(bags.where(F.col("bag").isNotNull()), keep=(group,))
            .groupBy(group, "term").agg(F.max("m").alias("m")))


def sum_all(bags: DataFrame, group: str = "owner") -> DataFrame:
    """Total multiplicity of each term over the group's bags."""
    return (explode_bags(bags.where(F.col("bag").isNotNull()), keep=(group,))
            .groupBy(group, "term").agg(F.sum("m").alias("m")))


def latest_is_sub_of_rest(bags: DataFrame, group: str = "owner") -> DataFrame:
    """For groups of two or more bags: is the latest (greatest ``seq``, then
    ``bag_id``) contained in the intersection of the others?"""
    present = bags.where(F.col("bag").isNotNull())
    latest = (present.groupBy(group)
              .agg(F.max(F.struct("seq", "bag_id")).alias("_last"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2)
              .select(group, F.col("_last.bag_id").alias("latest_bag_id"), "_n"))
    rest = present.join(latest.select(group, "latest_bag_id"), group).where(F.col("bag_id") != F.col("latest_bag_id"))
    inter = intersect_all(rest.select(group, "bag"), group).withColumnRenamed("m", "_im")
    latest_entries = explode_bags(
        present.join(latest.select(group, F.col("latest_bag_id").alias("bag_id")), [group, "bag_id"]),
        keep=(group,))
    contained = (latest_entries.join(inter, [group, "term"], "left")
               .groupBy(group).agg(F.bool_and(F.coalesce(F.col("m") <= F.col("_im"), F.lit(False))).alias("_ok")))
    return (latest.join(contained, group, "left")
            .select(group, "latest_bag_id", F.coalesce(F.col("_ok"), F.lit(True)).alias("is_sub")))


def merge_last_wins(bags: DataFrame, group: str = "owner",
                    order: tuple[str, ...] = ("seq", "bag_id")) -> DataFrame:
    """Merge the group's bags in order; a term keeps its value in the last bag having it.

    Groups with no present bag, or only empty ones, give an empty map.
    """
    present = bags.where(F.col("bag").isNotNull())
    entries = present.select(group, F.struct(*order).alias("_o"), F.explode("bag").alias("term", "m"))
    last = entries.groupBy(group, "term").agg(F.max_by("m", "_o").alias("m"))
    merged = last.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("term", "m"))).alias("merged"))
    groups = bags.select(group).distinct()
    empty = F.create_map().cast("map<string,bigint>")
    return groups.join(merged, group, "left").select(group, F.coalesce("merged", empty).alias("merged"))
