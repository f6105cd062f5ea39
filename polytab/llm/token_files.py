"""Token ids of texts in Parquet files made for selective reads.

Texts are dealt to files by ranges of their ids and sorted in each. A row holds a text's ids as a list column, beside
its own id, the number of tokens and how many tokens of the file come before it. Token ids repeat, so their column is
dictionary-encoded; counts and positions are delta-encoded. Row groups and pages are small and indexed: reading counts
doesn't touch the tokens, and reading some texts touches only the pages that hold them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
#: Text bytes for each file.
FILE_BYTES = 32 << 20
ROW_GROUP_BYTES, PAGE_BYTES = 16 << 20, 128 << 10
#: Text bytes whose parts a task encodes together, and those that it cuts into parts at a time.
BLOCK_BYTES, SLICE_BYTES = 1 << 23, 1 << 21
#: Parts that the tokenizer gets as one text.
JOINED_PARTS = 1 << 6
#: Parts of texts that a Python process remembers.
KNOWN_SPANS = 1 << 17
#: How byte-level tokenizers spell a space.
SPACE = "\u0120"
BYTE = np.arange(256)
ALNUM = np.array([chr(b).isalnum() and b < 128 for b in BYTE])
#: ASCII marks that end a word. An apostrophe may belong to it.
MARK = (BYTE > 32) & (BYTE < 127) & ~ALNUM & (BYTE != ord("'"))
#: Bytes that, next to white space, surely belong to something else.
SOLID = (BYTE > 32) & (BYTE < 127) | (BYTE > 0xC2) & ~np.isin(BYTE, [0xE1, 0xE2, 0xE3])
#: First bytes of two-byte Latin and Cyrillic letters.
LETTER_LEAD = (BYTE > 0xC2) & (BYTE < 0xCA) | (BYTE == 0xD0) | (BYTE == 0xD1)
WRITER = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
          "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES)}


class Encoder:
    """Encodes texts part by part, each part once. ``numbers`` has the most frequent parts so far, whose ids are remembered."""

    def __init__(self, model: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(model)
        pieces = self.tokenizer.get_vocab()
        self.opens_part = np.zeros(max(pieces.values(), default=0) + 1, bool)
        self.opens_part[[i for piece, i in pieces.items() if piece.startswith(SPACE)]] = True
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_ids = np.array([end_id], np.int32)
        self.numbers: dict[str, int] = {}
        self.counts = np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def lists(self, texts: pa.StringArray) -> pa.ChunkedArray:
        """Ids of each text, with the end id behind them."""
        sizes, coded = [], []
        for a, b in _blocks(texts, SLICE_BYTES):
            parts, n_parts = _parts(texts[a:b], self.added)
            sizes.append(n_parts)
            coded.append(parts.dictionary_encode())
        coded = pa.chunked_array(coded, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
        distinct = coded.chunk(0).dictionary if sizes else pa.array([], pa.string())

        n_known = len(self.numbers)
        known = pc.index_in(distinct, value_set=pa.array(self.numbers, pa.string()))
        is_new = known.is_null().to_numpy(zero_copy_only=False)
        new = distinct.filter(pa.array(is_new))
        numbers = known.fill_null(0).to_numpy().copy()
        numbers[is_new] = np.arange(n_known, n_known + len(new))
        new_ids, new_ends = self._encode(new)
        ids = np.concatenate([self.ids, new_ids, self.end_ids])
        ends = np.concatenate([self.ends, new_ends + np.int32(len(self.ids)), np.array([len(ids)], np.int32)])

        counts, lists = np.append(self.counts, np.zeros(len(new), np.int64)), []
        for n_parts, block in zip(sizes, coded.chunks):
            used, text_ends = numbers[block.indices.to_numpy()], np.cumsum(n_parts)
            counts += np.bincount(used, minlength=len(counts))
            flat, part_ends = _joined(ids, ends, np.insert(used, text_ends, len(counts)))
            offsets = np.append(0, part_ends[text_ends + np.arange(len(n_parts))])
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)))
        self._remember(new, counts, ids, ends)
        return pa.chunked_array(lists, pa.list_(pa.int32()))

    def _remember(self, new: pa.StringArray, counts: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        kept = np.sort(np.argsort(-counts, kind="stable")[:KNOWN_SPANS])
        parts = pa.concat_arrays([pa.array(self.numbers, pa.string()), new]).take(pa.array(kept))
        self.numbers = {part: n for n, part in enumerate(parts.to_pylist())}
        self.counts = counts[kept]
        self.ids, self.ends = _joined(ids, ends, kept)

    def _encode(self, parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts, one after the other, and where each part ends among them.

        Many parts that are a space and a word are encoded as one text, which is faster. In it, only the first piece of
        each part starts with a space.
        """
        ids, sizes = array("i"), array("i")

        def add(texts):
            for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids.extend(encoding.ids)
                sizes.append(len(encoding))

        offsets, data = _bytes(parts)
        second = np.append(data, np.uint8(0))[offsets[:-1] + 1]
        is_word = (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1) & SOLID[second]
        words, others = np.flatnonzero(is_word), np.flatnonzero(~is_word)
        for i in range(0, len(words), JOINED_PARTS):
            group = parts.take(pa.array(words[i:i + JOINED_PARTS])).to_pylist()
            [encoding] = self.tokenizer.encode_batch_fast(["".join(group)], add_special_tokens=False)
            found = np.array(encoding.ids, np.int32)
            starts = np.flatnonzero(self.opens_part[found])
            if len(starts) == len(group):
                ids.frombytes(found.tobytes())
                sizes.frombytes(np.diff(starts, append=len(found)).astype(np.int32).tobytes())
            else:  # spaces within a part, or a model that spells them in another way
                add(group)
        for i in range(0, len(others), JOINED_PARTS):
            add(parts.take(pa.array(others[i:i + JOINED_PARTS])).to_pylist())
        ends = np.cumsum(np.frombuffer(sizes, np.int32), dtype=np.int32)
        return _joined(np.frombuffer(ids, np.int32), ends, np.argsort(np.concatenate([words, others])))


encoder = lru_cache(2)(Encoder)


def token_lists(texts: pa.StringArray, model: str, end_id: int = END_ID) -> pa.ChunkedArray:
    """Ids of each text, with ``end_id`` behind them. ``model`` is the definition of a byte-level tokenizer as JSON text.

    No piece of such a model continues from a word into a following space or mark, so texts are cut there and each
    different part is encoded once. Where a cut could change the ids, as within white space, there is none.
    """
    return encoder(model, end_id).lists(texts)


def _joined(ids: np.ndarray, ends: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the numbered parts, one after the other, and where each part ends among them."""
    sizes = np.diff(ends, prepend=np.int32(0))[parts]
    out = np.cumsum(sizes, dtype=np.int32)
    places = np.repeat(ends[parts] - out, sizes)
    places += np.arange(len(places), dtype=np.int32)
    return ids[places], out


def _bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and the last one ends, and the UTF-8 bytes of all."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]


def _parts(texts: pa.StringArray, added: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The parts of all texts, and how many each text has. Texts with an ``added`` token are cut before spaces only."""
    offsets, data = _bytes(texts)
    solid, is_line_end = SOLID[data], data == ord("\n")
    # behind a letter or digit: marks; 0x97 and 0xB7 are the signs for times and division
    ends_word = ALNUM[data]
    ends_word[1:] |= LETTER_LEAD[data[:-1]] & (data[1:] & 0xDF != 0x97)
    cuts = MARK[data]
    cuts[1:] &= ends_word[:-1]
    # behind a single line end: letters and digits
    cuts[2:] |= solid[:-2] & is_line_end[1:-1] & ALNUM[data[2:]]
    for token in added:
        for i in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
            cuts[offsets[i]:offsets[i + 1]] = False
    # spaces next to something other than white space
    beside = np.append(solid, False)[1:]
    beside[offsets[offsets > 0] - 1] = False
    beside[1:] |= solid[:-1]
    cuts |= beside & (data == ord(" "))
    cuts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(cuts), len(data)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return parts, np.diff(np.searchsorted(starts[:-1], offsets))


def _blocks(texts: pa.StringArray, size: int):
    """First and last row of each block of about ``size`` bytes."""
    block = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // size
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
    return zip(cuts, cuts[1:])


def write_tokens(docs: DataFrame, path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = END_ID) -> None:
    """Write the token ids of every row's whole text below ``path``, in ascending order of ids.

    Null and empty texts have only ``end_id``. Null ids come first. Rows that share an id are ordered by a hash of
    their texts; equal rows are written as often as they come. An empty table gives files without rows.
    """
    with open(model_path, encoding="utf-8") as file:
        model = file.read()

    def encoded(batches):
        before = 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for a, b in _blocks(texts, BLOCK_BYTES):
                for ids in token_lists(texts[a:b], model, end_id).chunks:
                    sizes = ids.value_lengths().to_numpy().astype(np.int64)
                    starts = before + np.cumsum(sizes) - sizes
                    before += int(sizes.sum())
                    yield pa.record_batch([batch.column(0)[a:a + len(ids)], pa.array(starts), pa.array(sizes), ids],
                                          [id_col, "before", "n_tokens", "ids"])
                    a += len(ids)
                pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    n_files = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES) + 1
    order = [F.col(id_col), F.col("_tie")]
    (rows.withColumn("_tie", F.xxhash64("text")).repartitionByRange(n_files, *order).sortWithinPartitions(*order)
     .mapInArrow(encoded, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, before long, n_tokens long, ids array<int>")
     .withColumn("part", F.spark_partition_id())
     .write.options(**WRITER).parquet(f"{path}/tokens"))
    # one row for each file: tokens in all files before it
    sizes = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
     .write.parquet(f"{path}/starts"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The id column, ``start, n_tokens, ids`` of every text that :func:`write_tokens` has written.

    ``start`` counts the tokens of all texts before. Columns that aren't used are not read.
    """
    rows = spark.read.parquet(f"{path}/tokens")
    starts = spark.read.parquet(f"{path}/starts")
    return rows.join(F.broadcast(starts), "part").select(
        rows.columns[0], (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32``: the CRC-32 of each text's ids as little-endian 32-bit integers."""
    def checked(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], [*batch.schema.names[:3], "ids_crc32"])

    tokens = tokens.select(id_col, "start", "n_tokens", "ids")
    return tokens.mapInArrow(checked, f"`{id_col}` {tokens.schema[0].dataType.simpleString()}, start long, n_tokens long, "
                                      "ids_crc32 long")
