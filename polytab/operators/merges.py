"""Dataset merges and drops: catalog checks plus one rewrite of the unified table.

Type lists are compared on the small catalog; the unified table is then
rewritten in a single pass with ``when`` on ``dataset_id`` (no join with
the large table is needed beyond a broadcastable mapping of ids).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polytab.functions.packed import row_array
from polytab.operators.catalog import make_urn, with_catalog_columns
from polytab.operators.graph import follow_to_root


def type_lists(datasets: DataFrame) -> DataFrame:
    cat = with_catalog_columns(datasets)
    return cat.select("dataset_id", "namespace", "name", "sametypes_as", "urn", "info",
                      F.coalesce(F.col("field_types"), F.array().cast("array<string>")).alias("types"))


def merge_pairs(datasets: DataFrame) -> DataFrame:
    """Each dataset S with ``sametypes_as = T`` (T in the catalog) taken as a merge of S into T."""
    t = type_lists(datasets)
    s = t.where(F.col("sametypes_as").isNotNull()).select(
        F.col("dataset_id").alias("source_id"), F.col("sametypes_as").alias("into_id"), F.col("types").alias("_st"))
    into = t.select(F.col("dataset_id").alias("into_id"), F.col("types").alias("_tt"))
    return (s.join(into, "into_id").select(
        "source_id", "into_id",
        F.when(F.col("source_id") == F.col("into_id"), F.lit("self"))
        .when(F.col("_st") == F.col("_tt"), F.lit("merged")).otherwise(F.lit("mismatch")).alias("status")))


def final_moves(moves: DataFrame) -> DataFrame:
    """``moves`` with each source's target replaced by the last dataset of its chain, the one that stays.

    Sources whose chain runs in a circle have no such dataset; they aren't moved.
    """
    targets = moves.select(F.col("into_id").alias("dataset_id")).distinct() \
        .join(moves.select(F.col("source_id").alias("dataset_id")), "dataset_id", "left_anti")
    nodes = moves.select(F.col("source_id").alias("dataset_id"), F.col("into_id").alias("projection_of")) \
        .unionByName(targets.withColumn("projection_of", F.lit(None).cast("bigint")))
    return (follow_to_root(nodes).where("root_id IS NOT NULL AND root_id != dataset_id")
            .select(F.col("dataset_id").alias("source_id"), F.col("root_id").alias("into_id")))


def move_records(records: DataFrame, moves: DataFrame) -> DataFrame:
    """Rewrite ``dataset_id`` and ``part_id`` of moved records in one pass.

    ``moves`` maps ``source_id`` to ``into_id``; each source gets its own new
    part above the target's highest part.
    """
    top_part = records.groupBy(F.col("dataset_id").alias("into_id")).agg(F.max("part_id").alias("_top"))
    w = Window.partitionBy("into_id").orderBy("source_id")
    parts = (moves.join(top_part, "into_id", "left")
             .select("source_id", "into_id",
                     (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("int").alias("_new_part")))
    joined = records.join(parts.withColumnRenamed("source_id", "dataset_id"), "dataset_id", "left")
    return joined.select(
        "record_id",
        F.coalesce("into_id", "dataset_id").alias("dataset_id"),
        F.coalesce("_new_part", "part_id").alias("part_id"),
        *[c for c in records.columns if c not in ("record_id", "dataset_id", "part_id")])


def merge_groups(datasets: DataFrame) -> DataFrame:
    """All-or-none merges: per target, every source must match its type list."""
    t = type_lists(datasets)
    s = t.where(F.col("sametypes_as").isNotNull() & (F.col("sametypes_as") != F.col("dataset_id"))).select(
        F.col("dataset_id").alias("source_id"), F.col("sametypes_as").alias("into_id"), F.col("types").alias("_st"))
    into = t.select(F.col("dataset_id").alias("into_id"), F.col("types").alias("_tt"))
    return (s.join(into, "into_id").groupBy("into_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.bool_and(F.col("_st") == F.col("_tt")).alias("_all"),
        F.collect_list("source_id").alias("sources"))
        .select("into_id", "n_sources", F.when(F.col("_all"), "merged").otherwise("mismatch").alias("status"),
                "sources"))


def compatible_copies(datasets: DataFrame) -> DataFrame:
    """Per target T named by ``sametypes_as``: T and every S of equal type list.

    Gives ``(into_id, member_id, new_urn, source_urn)`` with the new dataset
    named ``<T.name>_merged`` in T's namespace.
    """
    t = type_lists(datasets)
    targets = t.join(t.where(F.col("sametypes_as").isNotNull()).select(F.col("sametypes_as").alias("dataset_id")).distinct(),
                     "dataset_id", "left_semi")
    tt = targets.select(F.col("dataset_id").alias("into_id"), F.col("types").alias("_tt"),
                        make_urn(F.col("namespace"), F.concat(F.col("name"), F.lit("_merged"))).alias("new_urn"))
    members = t.where(F.col("sametypes_as").isNotNull() & (F.col("sametypes_as") != F.col("dataset_id"))).select(
        F.col("sametypes_as").alias("into_id"), F.col("dataset_id").alias("member_id"),
        F.col("types").alias("_st"), F.col("urn").alias("source_urn"))
    copies = members.join(tt, "into_id").where(F.col("_st") == F.col("_tt")).select("into_id", "member_id", "new_urn", "source_urn")
    selves = tt.join(t.select(F.col("dataset_id").alias("into_id"), F.col("urn").alias("source_urn")), "into_id") \
        .select("into_id", F.col("into_id").alias("member_id"), "new_urn", "source_urn")
    return selves.unionByName(copies)


def with_origin_field(info: Column) -> Column:
    """A resource descriptor with one more text field, ``origin``; one without fields stays as it is."""
    def but(value: Column, key: str, new: Column) -> Column:
        rest = F.map_filter(F.try_variant_get(value, "$", "map<string,variant>"), lambda k, v: k != key)
        return F.to_variant_object(F.map_concat(rest, F.create_map(F.lit(key), new)))
    v = F.try_parse_json(info)
    fields = F.try_variant_get(v, "$.schema.fields", "array<variant>")
    added = F.concat(fields, F.array(F.parse_json(F.lit('{"name": "origin", "type": "string"}')))).cast("variant")
    schema = F.try_variant_get(v, "$.schema", "variant")
    return F.when(fields.isNull(), info).otherwise(F.to_json(but(v, "schema", but(schema, "fields", added))))


def copied_rows(copies: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows of merged datasets as ``source, part_id, row_no, j``, with the URN they come from after their last field.

    ``copies`` holds records with ``into_id, new_urn, source_urn``. Each part of each member becomes a part of its own,
    the target's first. Chunks of rows, and records that are no JSON array, are copied unchanged.
    """
    w = Window.partitionBy("new_urn").orderBy(F.col("dataset_id") != F.col("into_id"), "dataset_id", "part_id")
    parts = copies.select("new_urn", "into_id", "dataset_id", "part_id").distinct() \
        .select("new_urn", "dataset_id", "part_id", F.row_number().over(w).alias("_part"))
    width = with_catalog_columns(datasets).where(F.col("jtd") == "tab-1apr").select(
        F.col("dataset_id").alias("into_id"), F.size("field_names").alias("_width"))
    row, size = row_array(F.col("j")), F.size(row_array(F.col("j")))
    origin = F.to_json(F.array("source_urn"))
    # the text is extended rather than written anew, so that numbers keep their spelling
    short = F.concat(F.regexp_replace("j", r"\s*\]\s*$", ""), F.when(size > 0, ",").otherwise(""),
                     F.repeat(F.lit("null,"), F.col("_width") - size), F.substring(origin, 2, 1 << 30))
    long = F.to_json(F.concat(F.slice(row, F.lit(1), F.col("_width")), F.array(F.col("source_urn").cast("variant"))))
    return (copies.join(parts, ["new_urn", "dataset_id", "part_id"]).join(width, "into_id", "left")
            .select(F.col("new_urn").alias("source"), F.col("_part").alias("part_id"), "row_no",
                    F.when(row.isNull() | ~(F.col("_width") > 0) | F.col("_width").isNull(), F.col("j"))
                    .when(size <= F.col("_width"), short).otherwise(long).alias("j")))
