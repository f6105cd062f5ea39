"""Phrases of two and three words that occur together more often than their parts would suggest.

All suffixes of a text, cut after three words, form a tree: each phrase is a node, and the leaves below it add up to its
count. The tree is built in groups of word prefixes that fit a task's memory. A prefix too frequent for a group is
extended by its next word, and each longer one can then go to another group. Every group builds its subtrees on its own.

Tasks first count the suffixes of a block of text, so that a group gets each of them once for each block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polytab.llm.text import stored

MIN_COUNT = 10
TOP_PHRASES = 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 50
#: Words that a task counts at a time. The number of different ones must fit ``CODE_BITS``.
BLOCK_WORDS, CODE_BITS = 1 << 20, 21
#: Text bytes for each group of prefixes. A prefix with over an eighth of a group's share of the words is extended.
GROUP_BYTES, PART_OF_GROUP = 16 << 20, 8
#: Keys over which frequent words, and the phrases of a language, are spread.
SALTS = 32
#: Multiplier of the prefix hashes: any large odd number.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Stands between pieces of text, which phrases don't cross. UTF-8 has no such byte.
BREAK = b"\xff"
PIECES = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(PIECES).replace(BREAK, b" \xff ").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _prefix_hashes(lang: str, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> list[np.ndarray]:
    """Hashes of the prefixes of one, two and three words, from hashes of the words."""
    one = _hashes([lang]) * BASE + first
    two = one * BASE + second
    return [one, two, two * BASE + third]


def _suffix_counts(words: list[bytes]):
    """``vocabulary, codes, counts`` for each block of a row of words; a row of ``codes`` has up to three words.

    Code 0 is the break: it follows a suffix that ends early.
    """
    mask = (1 << CODE_BITS) - 1
    for at in range(0, len(words), BLOCK_WORDS):
        coded = pa.array([BREAK, *words[at:at + BLOCK_WORDS + 2]], pa.binary()).dictionary_encode()
        codes = np.append(coded.indices.to_numpy().astype(np.int64), [0, 0])
        n = min(BLOCK_WORDS, len(words) - at)
        first, second, third = (codes[i:i + n] for i in (1, 2, 3))
        suffixes = first << 2 * CODE_BITS | second << CODE_BITS | np.where(second == 0, 0, third)
        suffixes, counts = np.unique(suffixes[first != 0], return_counts=True)
        yield (coded.dictionary.to_pylist(),
               np.stack([suffixes >> 2 * CODE_BITS, suffixes >> CODE_BITS & mask, suffixes & mask]), counts)


def _blocks(batches):
    """``lang, vocabulary, codes, counts`` of the suffixes of all texts."""
    found: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = _words(text)
            found.setdefault(lang, []).extend(words)
            found[lang].append(BREAK)
            size += len(words) + 1
            if size >= BLOCK_WORDS:
                for of, row in found.items():
                    yield from ((of, *block) for block in _suffix_counts(row))
                found, size = {}, 0
    for of, row in found.items():
        yield from ((of, *block) for block in _suffix_counts(row))


def _frequent_here(least_share: float):
    """Prefixes of one and two words with over ``least_share`` of a block's words, as ``prefix, n``; without a prefix, all
    words of the block."""
    def frequent(batches):
        for lang, vocabulary, codes, counts in _blocks(batches):
            if not len(counts):
                continue
            one, two, _ = _prefix_hashes(lang, *_hashes(vocabulary)[codes])
            for prefix in (one, two):
                starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
                n = np.add.reduceat(counts, starts)
                often = n > least_share * counts.sum()
                yield pa.record_batch([pa.array(prefix[starts[often]].view(np.int64)), pa.array(n[often])], ["prefix", "n"])
            yield pa.record_batch([pa.array([None], pa.int64()), pa.array([counts.sum()])], ["prefix", "n"])
    return frequent


def frequent_prefixes(docs: DataFrame, n_groups: int) -> np.ndarray:
    """Hashes of the prefixes to extend, sorted: those with over an eighth of an average group's words.

    A share of the whole is also reached in some block, so rarer prefixes need not leave their task. At most 16 prefixes
    of each length can be so frequent for each group; they are all that reaches the driver, as numbers of eight bytes.
    """
    least = 1 / (PART_OF_GROUP * n_groups)
    seen = stored(docs.mapInArrow(_frequent_here(least / 2), "prefix long, n long").groupBy("prefix")
                  .agg(F.sum("n").alias("n")), "phrase-prefixes")
    total = seen.where("prefix IS NULL").agg(F.sum("n")).first()[0] or 0
    found = seen.where(F.col("prefix").isNotNull() & (F.col("n") > least / 2 * total)).select("prefix")
    return np.sort(found.toPandas()["prefix"].to_numpy(np.int64).view(np.uint64))


def _listed(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(hashes), bool)
    return frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes


SENT = "part int, lang string, n int, words binary, leaves binary"


def _deal(frequent: np.ndarray, n_groups: int):
    """Send the suffixes of each block to the groups of their prefixes, one packed row for each group."""
    def deal(batches):
        for lang, vocabulary, codes, counts in _blocks(batches):
            if not len(counts):
                continue
            one, two, three = _prefix_hashes(lang, *_hashes(vocabulary)[codes])
            prefix = np.where(_listed(one, frequent), np.where(_listed(two, frequent), three, two), one)
            part = ((prefix >> np.uint64(32)) * np.uint64(n_groups) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, codes, counts = part[order], codes[:, order], counts[order]
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                used, own = np.unique(np.append(codes[:, a:b], 0), return_inverse=True)
                leaves = np.append(own[:-1], counts[a:b]).astype("<i4")
                yield pa.record_batch([pa.array([part[a]]), pa.array([lang]), pa.array([b - a], pa.int32()),
                                       pa.array([b" ".join([vocabulary[i] for i in used])], pa.binary()),
                                       pa.array([pa.compress(leaves.tobytes(), codec="zstd", asbytes=True)], pa.binary())],
                                      ["part", "lang", "n", "words", "leaves"])
    return deal


def _subtree(lang: str, rows: list[dict], frequent: np.ndarray, min_count: int) -> pa.Table:
    """Counts of the nodes of a group's subtrees. Of nodes that other groups share, each group has a part."""
    words = [row["words"].split(b" ") for row in rows]
    coded = pa.array([w for row in words for w in row], pa.binary()).dictionary_encode()
    offsets = np.cumsum([0, *map(len, words)])
    known = coded.indices.to_numpy()
    leaves = np.concatenate([np.frombuffer(pa.decompress(row["leaves"], 16 * row["n"], codec="zstd"), "<i4").reshape(4, -1)
                             for row in rows], axis=1)
    at = np.repeat(offsets[:-1], [row["n"] for row in rows])
    codes, counts = known[leaves[:3] + at], leaves[3].astype(np.int64)
    order = np.lexsort(codes[::-1])
    codes, counts = codes[:, order], counts[order]

    vocabulary = coded.dictionary.to_pylist()
    prefixes = _prefix_hashes(lang, *_hashes(vocabulary)[codes])
    phrases, sizes, totals = [], [], []
    new = np.zeros(len(counts), bool)
    new[0] = True
    for size in range(4):
        if size:
            new[1:] |= codes[size - 1, 1:] != codes[size - 1, :-1]
        starts = np.flatnonzero(new)
        total = np.add.reduceat(counts, starts)
        shared = _listed(prefixes[size - 1][starts], frequent) if size in (1, 2) else np.full(len(starts), size == 0)
        full = codes[size - 1, starts] != known[0] if size else np.ones(len(starts), bool)
        keep = full & (shared | (total >= min_count))
        phrases += [b" ".join([vocabulary[c] for c in row]) for row in codes[:size, starts[keep]].T.tolist()]
        sizes.append(np.full(keep.sum(), size, np.int32))
        totals.append(total[keep])
    return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                     "n_words": np.concatenate(sizes), "n": np.concatenate(totals)})


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n_words, n``: phrases of up to three words with ``min_count`` occurrences or more.

    ``docs`` has ``lang`` and ``text`` (binary). The empty phrase counts all words of a language.
    """
    n_groups = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES) + 1
    frequent = frequent_prefixes(docs, n_groups)

    def grow(rows: pa.Table) -> pa.Table:
        by_lang: dict[str, list[dict]] = {}
        for row in rows.to_pylist():
            by_lang.setdefault(row["lang"], []).append(row)
        return pa.concat_tables([_subtree(lang, found, frequent, min_count) for lang, found in by_lang.items()])

    nodes = (docs.mapInArrow(_deal(frequent, n_groups), SENT).groupBy("part")
             .applyInArrow(grow, "lang string, phrase string, n_words int, n long"))
    return (nodes.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("n_words") == 0)))


def _wide(c: Column) -> Column:
    return c.cast("decimal(15,0)")


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 top: int = TOP_PHRASES, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by how well their parts cohere.

    ``a`` counts a phrase of two or three words, ``l`` and ``r`` its two parts at its weakest cut, and ``n`` all words of
    the language. ``score`` is ``a * a / (l * r)`` in millionths. Phrases don't cross the marks ``.,;:!?`` or line ends;
    A-Z count as a-z. A phrase is left out if a longer one around it has ``covered_percent`` of its occurrences or more.
    Equal scores go by count, then by phrase. Null texts are empty, and texts without a language belong to ``und``.
    Repeated rows count each time; an empty table gives no rows. Counts are exact up to 10^15 words.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    phrases = stored(count_phrases(docs, min_count), "phrase-counts")
    found = phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"),
                                                F.split("phrase", " ").alias("words"))

    # a frequent word is part of many phrases: single words are there once for each salt
    salt = F.when(F.col("n_words") == 1, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    parts = phrases.where("n_words BETWEEN 1 AND 2").select("lang", F.explode(salt).alias("salt"), "phrase", "n")

    def joined_words(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    own_salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")
    for side, start, size in (("l", F.lit(1), F.col("k")), ("r", F.col("k") + 1, F.col("n_words") - F.col("k"))):
        cuts = (cuts.withColumn("salt", F.when(size == 1, own_salt).otherwise(0)).withColumn("part", joined_words(start, size))
                .join(parts.select("lang", "salt", F.col("phrase").alias("part"), F.col("n").alias(side)), ["lang", "salt", "part"])
                .drop("salt", "part"))
    score = F.call_function("div", _wide(F.col("a")) * _wide(F.col("a")) * F.lit(1_000_000).cast("decimal(7,0)"),
                            _wide(F.col("l")) * _wide(F.col("r")))
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_w"))
               .select("lang", "phrase", "a", "_w.*"))

    inside = F.array(*[joined_words(F.lit(i), F.lit(2)) for i in (1, 2)])
    around = (found.where("n_words = 3").select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = weakest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    # the best of each salt first, so that no task gets all phrases of a language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = reduce(lambda rows, keys: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                  .where(F.col("rank") <= top), (["lang", own_salt], ["lang"]), left)
    totals = phrases.where("n_words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
