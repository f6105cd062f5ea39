"""How far the sources of a language differ in their use of words.

Each source gives every term of its language a smoothed share, which depends only on how often the source uses it. So
two sources are compared by counts, not by terms: for each source and count there is a bitmap of the terms with that
count, and the bits that two bitmaps have in common tell how many terms have both counts. That number is multiplied by
the difference that the two counts make. Terms that a source lacks have no bitmap; their numbers follow by complement.

Terms are numbered by how often the language uses them. Terms of like frequency then share a word of 64 bits, and few
counts occur in each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polytab.llm.text import stored
from polytab.operators.ordering import rank_within

MIN_DOCS = 10
TOP_TERMS = 10
#: Shares are whole numbers of this many parts.
SHARE_PARTS = 10 ** 9
#: Words of text that a task counts at a time.
BLOCK_WORDS = 1 << 21
#: 64-bit words of a bitmap that one group of rows holds.
SLICE_WORDS = 64
#: Rows of a source are spread over this many keys when they meet the source's totals.
SALTS = 32
#: ASCII characters other than letters separate terms; A-Z count as a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _count_block(groups: list[tuple[str, str]], lengths: list[int], words: list[bytes]):
    """``lang, source, term, n, docs`` for the texts of a block."""
    names = sorted(set(groups))
    number = {g: i for i, g in enumerate(names)}
    coded = pa.array(words, pa.binary()).dictionary_encode()
    docs = np.repeat(np.arange(len(groups)), lengths)
    in_doc, n = np.unique(docs << 32 | coded.indices.to_numpy(), return_counts=True)
    key = np.array([number[g] for g in groups])[in_doc >> 32] << 32 | in_doc & 0xFFFFFFFF
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    terms = coded.dictionary.cast(pa.string()).take(pa.array(key[starts] & 0xFFFFFFFF))
    group = pa.array(key[starts] >> 32)
    table = pa.table({"lang": pa.array([g[0] for g in names]).take(group), "source": pa.array([g[1] for g in names]).take(group),
                      "term": terms, "n": np.add.reduceat(n, starts), "docs": np.diff(starts, append=len(key))})
    yield from table.to_batches(max_chunksize=1 << 16)


def _count_terms(batches):
    groups, lengths, words = [], [], []
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            found = text.translate(LETTERS).split()
            if found:
                groups.append((lang, source))
                lengths.append(len(found))
                words += found
            if len(words) >= BLOCK_WORDS:
                yield from _count_block(groups, lengths, words)
                groups, lengths, words = [], [], []
    if words:
        yield from _count_block(groups, lengths, words)


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term used ``n`` times among ``total`` uses of ``n_terms`` terms, in ``SHARE_PARTS`` parts."""
    wide = "decimal(20,0)"
    whole = F.nullif((total + 2 * n_terms).cast(wide), F.lit(0).cast(wide))
    return F.call_function("div", (n + 2).cast(wide) * F.lit(SHARE_PARTS).cast("decimal(10,0)"), whole) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _joint_cells(rows: pa.Table) -> pa.Table:
    """For each two sources, the summed differences of the terms that both use, beyond what each makes on its own."""
    rows = rows.sort_by([("word", "ascending"), ("source", "ascending")])
    names = rows["source"].combine_chunks().dictionary_encode()
    source = names.indices.to_numpy()
    word, p, p0 = (rows[c].to_numpy() for c in ("word", "p", "p0"))
    bits = rows["bits"].to_numpy().view(np.uint64)
    sums = np.zeros((len(names.dictionary),) * 2, np.int64)

    def f(x, y):
        return (x - y) ** 2 // (x + y)

    starts = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0))
    ends = np.append(starts[1:], len(word))
    word_ends = np.searchsorted(word, word[starts], "right")
    for a, b, end in zip(starts, ends, word_ends):
        common = np.bitwise_count(bits[a:b, None] & bits[None, b:end])
        i, j = np.nonzero(common)
        n = common[i, j].astype(np.int64)
        i, j = i + a, j + b
        np.add.at(sums, (source[i], source[j]),
                  n * (f(p[i], p[j]) - f(p[i], p0[j]) - f(p0[i], p[j]) + f(p0[i], p0[j])))
    i, j = np.nonzero(sums)
    low, high = (names.dictionary.take(pa.array(x)).to_pylist() for x in (i, j))
    pairs = [(*sorted(x), v) for *x, v in zip(low, high, sums[i, j].tolist())]
    return pa.table({"lang": [rows["lang"][0].as_py()] * len(pairs), "a": pa.array([x[0] for x in pairs], pa.string()),
                     "b": pa.array([x[1] for x in pairs], pa.string()), "joint": pa.array([x[2] for x in pairs], pa.int64())})


def _pair_values(used: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for every two sources of a language, ``a`` before ``b``."""
    levels = stored(used.groupBy("lang", "source", "p", "p0", F.shiftright("place", 6).alias("word"))
                    .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")), "count-bitmaps")
    joint = (levels.groupBy("lang", F.floor(F.col("word") / SLICE_WORDS).alias("slice"))
             .applyInArrow(_joint_cells, "lang string, a string, b string, joint long")
             .groupBy("lang", "a", "b").agg(F.sum("joint").alias("joint")))
    sizes = levels.groupBy("lang", "source", "p", "p0").agg(F.sum(F.bit_count("bits")).alias("n"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("q0"))
    alone = (sizes.join(others, "lang").where("source != other").groupBy("lang", "source", "other")
             .agg(F.sum(F.col("n") * (difference(F.col("p"), F.col("q0")) - difference(F.col("p0"), F.col("q0")))).alias("alone")))
    x = groups.select("lang", F.col("source").alias("a"), "n_terms", "p0")
    pairs = x.join(others.withColumnRenamed("other", "b"), "lang").where("a < b")
    first = alone.select("lang", F.col("source").alias("a"), F.col("other").alias("b"), F.col("alone").alias("_a"))
    second = alone.select("lang", F.col("source").alias("b"), F.col("other").alias("a"), F.col("alone").alias("_b"))
    for side in (joint, first, second):
        pairs = pairs.join(side, ["lang", "a", "b"], "left")
    neither = F.col("n_terms") * difference(F.col("p0"), F.col("q0"))
    return pairs.select("lang", "a", "b", sum((F.coalesce(v, F.lit(0)) for v in (F.col("joint"), F.col("_a"), F.col("_b"))),
                                              F.coalesce(neither, F.lit(0))).alias("value"))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of each language.

    Part ``pair`` ranks the language's other sources by how far they differ, over all terms that at least ``min_docs``
    texts of the language hold. Part ``term`` ranks the ``top_terms`` terms that mark the source: those it uses more
    than the language does. Ties go by item. Null texts, languages and sources count as empty strings; a source without
    terms still takes part, and where a language keeps no terms, all values are 0. Repeated rows count each time; an
    empty table gives no rows.
    """
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    docs = docs.select(lang, source, text)
    counts = stored(docs.withColumn("text", F.col("text").cast("binary"))
                    .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("uses"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).select("lang", "term", "uses", (-F.col("uses")).alias("_less")))
    placed = rank_within(kept, ["lang"], ["_less", "term"], "place").select("lang", "term", "uses", "place")
    used = stored(counts.drop("docs").join(placed, ["lang", "term"]), "kept-terms")

    by_lang = placed.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("uses").alias("lang_total"))
    by_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "n_terms", "lang_total")])
              .withColumn("p0", share(F.lit(0), F.col("total"), F.col("n_terms"))))
    groups = stored(groups, "source-totals")
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    used = (used.withColumn("salt", (F.col("place") % SALTS).cast("int")).join(salted, ["lang", "source", "salt"])
            .withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
            .withColumn("q", share(F.col("uses"), F.col("lang_total"), F.col("n_terms"))))

    values = _pair_values(used, groups)
    pairs = values.select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), "value"),
                                                   F.struct(F.col("b").alias("source"), F.col("a").alias("item"), "value"))))
    terms = used.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                       difference(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
