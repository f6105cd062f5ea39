"""Removal of passages that an earlier document already holds.

A passage is found through its windows of 13 consecutive words. Rabin-Karp hashes of all windows are dealt to
buckets by hash, where equal hashes meet and the smallest document id wins. What is to go travels back to its
document, and windows that overlap merge into maximal intervals.

Window hashes outnumber documents by far, so tasks send packed columns of many windows instead of a row for each.
Before that, a task settles what it can itself: of a passage that it holds in many documents, only the one with the
smallest id is sent on. A passage that a third of all documents share thus costs one entry per task.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
#: Multiplier of the rolling hash: any large odd number.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Windows that a task hashes and sorts at a time.
BLOCK_WINDOWS = 1 << 21
#: Text bytes for each bucket of windows and each group of documents.
PART_BYTES = 16 << 20


def _pack(*columns: np.ndarray) -> bytes:
    """Compressed columns of one length, byte by byte of their values: high bytes are alike and nearly vanish."""
    planes = [np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T) for c in columns]
    return pa.compress(b"".join(p.tobytes() for p in planes), codec="zstd", asbytes=True)


def _unpack(payloads: list[bytes], sizes: list[int], n_columns: int) -> list[np.ndarray]:
    parts = [np.frombuffer(pa.decompress(p, decompressed_size=8 * n_columns * n, codec="zstd"), np.uint8)
             .reshape(n_columns, 8, n) for p, n in zip(payloads, sizes) if n]
    if not parts:
        return [np.zeros(0, np.uint64)] * n_columns
    return [np.concatenate([np.ascontiguousarray(p[i].T).view("<u8").ravel() for p in parts]) for i in range(n_columns)]


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash (modulo 2^64) of each run of 13 word hashes."""
    h = np.zeros(max(len(words) - WINDOW_WORDS + 1, 0), np.uint64)
    for i in range(WINDOW_WORDS if len(h) else 0):
        h = h * BASE + words[i:i + len(h)]
    return h


def _held_earlier(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash, and for each window in that order whether a smaller id has the same hash."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    least = np.minimum.reduceat(ids, starts)
    return order, ids > np.repeat(least, np.diff(np.append(starts, len(ids))))


SENT = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("n", pa.int64()), ("payload", pa.binary())])


def _sent(columns: list[np.ndarray], part: np.ndarray, settled: bool):
    """Record batch with one packed row for each part; the columns are sorted by ``part``."""
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, int)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.record_batch([pa.array([int(part[a]) for a, _ in spans], pa.int32()),
                            pa.array([settled] * len(spans), pa.bool_()),
                            pa.array([int(b - a) for a, b in spans], pa.int64()),
                            pa.array([_pack(*(c[a:b] for c in columns)) for a, b in spans], pa.binary())], schema=SENT)


def _removals(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, n_parts: int):
    """Windows to remove, as sent to the groups of documents that hold them."""
    part = ids.astype(np.int64) % n_parts
    order = np.argsort(part, kind="stable")
    return _sent([ids[order], at[order], hashes[order]], part[order], True)


def _hash_block(ids: list[int], words: list[np.ndarray], n_parts: int):
    lengths = np.array([len(w) for w in words])
    hashes = window_hashes(np.concatenate(words))
    at = (np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths))[:len(hashes)]
    inside = at <= (np.repeat(lengths, lengths) - WINDOW_WORDS)[:len(hashes)]
    hashes, at, owners = hashes[inside], at[inside], np.repeat(np.array(ids, np.int64), lengths)[:len(inside)][inside]
    order, settled = _held_earlier(hashes, owners)
    yield _removals(hashes[order[settled]], owners[order[settled]], at[order[settled]], n_parts)
    order = order[~settled]
    hashes = hashes[order]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    yield _sent([hashes, owners[order], at[order]], bucket, False)


def _hash_windows(n_parts: int):
    def batches(rows):
        ids, words, size = [], [], 0
        for batch in rows:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = text.as_buffer().to_pybytes().split() if text.is_valid and doc_id.is_valid else []
                if len(found) >= WINDOW_WORDS:
                    ids.append(doc_id.as_py())
                    words.append(_word_hashes(found))
                    size += len(found)
                if size >= BLOCK_WINDOWS:
                    yield from _hash_block(ids, words, n_parts)
                    ids, words, size = [], [], 0
        if ids:
            yield from _hash_block(ids, words, n_parts)
    return batches


def _settle_bucket(n_parts: int):
    def settle(rows: pa.Table) -> pa.Table:
        done, rows = rows.filter(rows["settled"]), rows.filter(pc.invert(rows["settled"]))
        hashes, ids, at = _unpack(rows["payload"].to_pylist(), rows["n"].to_pylist(), 3)
        if not len(hashes):
            return done
        order, repeated = _held_earlier(hashes, ids.view(np.int64))
        found = order[repeated]
        return pa.concat_tables([done.cast(SENT), pa.Table.from_batches([_removals(hashes[found], ids[found], at[found], n_parts)])])
    return settle


def _cut(id_col: str, id_type: pa.DataType):
    """Apply the removals of a group of documents to their words."""
    def cut(docs: pa.Table, removals: pa.Table) -> pa.Table:
        ids, at, hashes = _unpack(removals["payload"].to_pylist(), removals["n"].to_pylist(), 3)
        order = np.argsort(ids.view(np.int64), kind="stable")
        ids, at, hashes = ids.view(np.int64)[order], at[order].astype(np.int64), hashes[order]
        doc_ids = docs[id_col].to_pylist()
        wanted = np.array([i if i is not None else -1 for i in doc_ids], np.int64)
        first, last = np.searchsorted(ids, wanted, "left"), np.searchsorted(ids, wanted, "right")
        shared = {i for i, n in Counter(doc_ids).items() if n > 1}
        n_words, n_removed, kept, spans = [], [], [], []
        for doc_id, text, a, b in zip(doc_ids, docs["text"], first, last):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            n_words.append(len(words))
            if a == b or doc_id is None:
                n_removed.append(0)
                kept.append(b" ".join(words))
                spans.append([])
                continue
            mine = at[a:b]
            if doc_id in shared:  # the windows of all rows with this id: keep those that this text has at their place
                own = window_hashes(_word_hashes(words))
                inside = mine < len(own)
                mine = mine[inside][own[mine[inside]] == hashes[a:b][inside]]
            starts = np.zeros(len(words) + 1, np.int64)
            starts[mine + 1] = 1
            seen = np.cumsum(starts)
            covered = seen[1:] > np.concatenate([np.zeros(WINDOW_WORDS, np.int64), seen[1:]])[:len(words)]
            n_removed.append(int(covered.sum()))
            kept.append(b" ".join(compress(words, ~covered)))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
            spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
        return pa.table({id_col: pa.array(doc_ids, id_type), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})
    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_removed, kept_text, removed`` for every row.

    ``removed`` lists the maximal word intervals (end exclusive) that go: all words covered by a window whose word
    sequence also starts in a document with a smaller id. ``kept_text`` joins the other words by single spaces.
    Windows are judged on the input, not on what is left. Null texts have no words; texts of under 13 words lose
    none. Rows that share an id don't remove each other's words, and a row with a null id neither loses nor removes
    any. Ids are integers. Different windows share a 64-bit hash with a chance of about 1 in 10^19 for each pair.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = int(size // PART_BYTES) | 1
    sent = "part int, settled boolean, n long, payload binary"
    windows = docs.mapInArrow(_hash_windows(n_parts), sent)
    removals = windows.groupBy("part").applyInArrow(_settle_bucket(n_parts), sent)
    part = F.coalesce(F.pmod(F.col(id_col), F.lit(n_parts)), F.lit(0)).cast("int")
    id_type = docs.schema[0].dataType.simpleString()
    arrow_type = pa.int64() if id_type == "bigint" else pa.int32()
    return (docs.withColumn("part", part).groupBy("part").cogroup(removals.groupBy("part"))
            .applyInArrow(_cut(id_col, arrow_type),
                          f"`{id_col}` {id_type}, n_words long, n_removed long, kept_text string, "
                          "removed array<struct<start: int, end: int>>"))
