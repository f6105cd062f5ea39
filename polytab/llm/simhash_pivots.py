"""Near-duplicate texts by SimHash: fingerprints that differ in few bits are linked, and links form components.

Candidate pairs share all but a few blocks of bits. Each fingerprint carries its Hamming distances to a table of
pivots. By the triangle inequality, two fingerprints are at least as far apart as their distances to any pivot
differ, so most candidates are discarded before the exact bit comparison.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.llm.text import stored
from polytab.operators.graph import component_labels

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
N_PIVOTS = 12
#: Cells with more fingerprints than this are linked through shared neighbours instead of pairs.
PAIRED_CELL = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash, as a signed integer, of a text's word shingles; A-Z count as a-z, and no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col, fp`` for every row; a null text counts as empty."""
    def batches(rows):
        for batch in rows:
            texts = batch.column(1)
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                                 for t in texts), np.int64, len(texts))
            yield pa.record_batch([batch.column(0), pa.array(found)], [id_col, "fp"])

    docs = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    return docs.mapInArrow(batches, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def pivots(n: int = N_PIVOTS) -> list[int]:
    """Fixed reference fingerprints: hashes of 0, 1, 2, ..."""
    return [_signed(xxhash.xxh64_intdigest(str(i))) for i in range(n)]


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` has distinct ``fp`` with a representative ``rep``. Fingerprints within ``max_bits`` agree on at least
    two of ``max_bits + 2`` blocks of bits; a cell holds those that agree on the same two. In a cell of up to 16
    fingerprints, pairs are filtered by pivot distances and then compared. In larger cells (great families of near
    copies) each fingerprint is sent to all values within half the distance: two fingerprints are within
    ``max_bits`` exactly if they meet at such a value, and as few can meet at one, no pairs are built.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: linking through midpoints needs a middle")
    edges_at = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges_at, edges_at[1:])]
    masks = [_signed(x | y) for x, y in combinations(blocks, 2)]
    near = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("byte").alias(f"p{i}") for i, p in enumerate(pivots())]
    cells = nodes.select("rep", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                         .alias("part", "bits"))
    sizes = cells.groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = stored(cells.join(sizes, ["part", "bits"]), "simhash-cells")

    paired = cells.where(F.col("n") <= PAIRED_CELL).select("part", "bits", "rep", "fp", *near)
    x, y = paired.alias("x"), paired.alias("y")
    close = reduce(Column.__and__, [F.abs(F.col(f"x.p{i}") - F.col(f"y.p{i}")) <= max_bits for i in range(N_PIVOTS)])
    pairs = (x.join(y, (F.col("x.part") == F.col("y.part")) & (F.col("x.bits") == F.col("y.bits"))
                    & (F.col("x.fp") < F.col("y.fp")) & close)
             .where(F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits)
             .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")))

    flips = [_signed(sum(1 << i for i in bits)) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    meeting = (cells.where(F.col("n") > PAIRED_CELL).select("rep", "fp").distinct()
               .select("rep", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda m: F.col("fp").bitwiseXOR(m)))
                       .alias("middle"))
               .groupBy("middle").agg(F.collect_set("rep").alias("reps")).where(F.size("reps") > 1)
               .select(F.array_min("reps").alias("a"), F.explode("reps").alias("b")).where("a != b"))
    return pairs.union(meeting)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row.

    The component is the smallest id reachable over links of at most ``max_bits`` differing bits. Equal
    fingerprints are linked, those of empty and null texts (zero) too. Exact copies are collapsed to one
    representative before any comparison. Repeated rows stay; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min(id_col).alias("rep")), "simhash-distinct")
    labels = component_labels(link_fingerprints(nodes, max_bits)).withColumnRenamed("id", "rep")
    components = (nodes.join(labels, "rep", "left")
                  .select("fp", F.coalesce("label", "rep").alias("component_id")))
    return (marked.join(components, "fp")
            .select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate component; rows with a null id go."""
    kept = near_duplicates(docs, id_col, text_col).where(F.col(id_col) == F.col("component_id"))
    return docs.join(kept.select(id_col).distinct(), id_col, "left_semi").select(docs.columns)
