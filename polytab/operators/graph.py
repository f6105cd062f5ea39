"""Link following over the catalog: derivation roots and same-type families.

Both are iterative joins over an edge table. Each round is one distributed
join; lineage is cut with ``checkpoint()`` (reliable, in the cluster's
checkpoint folder) every few rounds so plans stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polytab.session import cut_lineage

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, i: int) -> DataFrame:
    return cut_lineage(df, "links") if (i + 1) % CHECKPOINT_EVERY == 0 else df


def follow_to_root(nodes: DataFrame, node: str = "dataset_id", parent: str = "projection_of") -> DataFrame:
    """Root and depth of each node's parent chain, by pointer doubling.

    A parent outside the node set ends the chain. After ``log2(n) + 1``
    doublings every chain that reaches a root has reached it; nodes whose
    chain enters a cycle get null root and depth.
    """
    ids = nodes.select(F.col(node).alias("id")).distinct()
    links = (nodes.select(F.col(node).alias("id"), F.col(parent).alias("p"))
             .join(ids.select(F.col("id").alias("p")), "p", "left_semi"))
    state = (ids.join(links, "id", "left")
             .select("id", F.coalesce("p", "id").alias("anc"),
                     F.when(F.col("p").isNull(), 0).otherwise(1).alias("depth")))
    n = max(ids.count(), 1)
    rounds = int(math.ceil(math.log2(n))) + 2
    for i in range(rounds):
        t = state.select(F.col("id").alias("anc"), F.col("anc").alias("_anc2"), F.col("depth").alias("_d2"))
        state = (state.join(t, "anc", "left")
                 .select("id",
                         F.when(F.col("_anc2") != F.col("anc"), F.col("_anc2")).otherwise(F.col("anc")).alias("anc"),
                         F.when(F.col("_anc2") != F.col("anc"), F.col("depth") + F.col("_d2"))
                         .otherwise(F.col("depth")).alias("depth")))
        state = _cut(state, i)
    roots = ids.join(links, "id", "left_anti").select(F.col("id").alias("anc"))
    done = state.join(roots.withColumn("_root", F.lit(True)), "anc", "left")
    return done.select(F.col("id").alias(node),
                       F.when(F.col("_root"), F.col("anc")).alias("root_id"),
                       F.when(F.col("_root"), F.col("depth")).cast("int").alias("depth"))


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, label`` for every node that occurs in ``edges``: the smallest node id of its component.

    Rounds of two steps: each node hooks its larger neighbours, then itself and its smaller neighbours, onto the
    smallest node it knows. Components turn into stars around their smallest node, long chains included, in a
    number of rounds that grows with the logarithm of their size. The loop ends when a round changes no edge. Null
    ends and self-links are ignored; repeated edges count once.
    """
    links = (edges.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("label"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("id != label").distinct())
    links, seen = cut_lineage(links, "links"), None
    while (state := _edge_digest(links)) != seen:
        seen = state
        both = links.union(links.select("label", "id"))
        least = both.groupBy("id").agg(F.min("label").alias("n")).select("id", F.least("id", "n").alias("least"))
        larger = (both.where("label > id").join(least, "id")
                  .select(F.col("label").alias("id"), F.col("least").alias("label")).distinct())
        least = larger.groupBy("id").agg(F.min("label").alias("least"))
        smaller = (larger.join(least, "id").where("label != least")
                   .select(F.col("label").alias("id"), F.col("least").alias("label")))
        links = cut_lineage(smaller.union(least.select("id", F.col("least").alias("label"))).distinct(), "links")
    roots = links.select(F.col("label").alias("id"), "label").distinct()
    return links.union(roots)


def _edge_digest(links: DataFrame) -> tuple:
    """Count and order-free hash of an edge table, to tell whether a round changed it."""
    h = F.xxhash64("id", "label")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(1 << 30)))).first())


def connected_components(nodes: DataFrame, node: str = "dataset_id", link: str = "sametypes_as") -> DataFrame:
    """Component (smallest node id) and its size for every node, over undirected links between listed nodes."""
    ids = nodes.select(F.col(node).alias("id")).where("id IS NOT NULL").distinct()
    edges = (nodes.select(F.col(node).alias("a"), F.col(link).alias("b"))
             .join(ids.select(F.col("id").alias("b")), "b", "left_semi"))
    label = (ids.join(component_labels(edges), "id", "left")
             .select("id", F.coalesce("label", "id").alias("label")))
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return label.join(sizes, "label").select(F.col("id").alias(node), F.col("label").alias("family_id"), "family_size")
