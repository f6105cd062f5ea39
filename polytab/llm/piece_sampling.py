"""Sampled SentencePiece segmentations, reproducible for each row, and lossless decoding.

All segmentations of a text form a lattice of pieces. Forward filtering sums the weight of every way to reach each
position; backward sampling then draws one whole segmentation in proportion to its weight. No piece continues from
one word into the next, so words are independent: each distinct word of a block of texts is filtered once, and all
occurrences of all words are sampled together, one piece at a time from their ends.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that a task samples at a time.
BLOCK_CHARS = 1 << 21
#: How far the log weight of spelling an unlisted character in bytes lies below that of the rarest piece.
BYTES_PENALTY = 10.0
WORD = re.compile(r"\n| *[^ \n]+| +")


class Pieces:
    """Pieces, ids and weights of a SentencePiece model with byte fallback.

    A BPE model scores pieces by merge order. That order is taken as a frequency rank, and weights follow Zipf's
    law. The scores of a unigram model (``log_scores=True``) are log probabilities. ``sharpness`` is the power to
    which weights are raised: higher values favour the likeliest segmentation.
    """

    def __init__(self, model_path: str, log_scores: bool = False, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.text: list[bytes] = []
        self.weight: dict[str, tuple[int, float]] = {}
        self.byte_id = np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            self.text.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.encode())
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.text[i], self.byte_id[value] = bytes([value]), i
            elif self.text[i]:
                score = model.get_score(i)
                self.weight[piece] = (i, float(sharpness * (score if log_scores else -np.log(2 - score))))
        if any(re.search(r"[^ ] |\n.|.\n", piece) for piece in self.weight):
            raise ValueError("the model has pieces that continue from one word into the next")
        self.longest = max(map(len, self.weight))
        self.log_weight = np.full(len(self.text), -np.inf)
        for i, weight in self.weight.values():
            self.log_weight[i] = weight
        self.unlisted = min(w for _, w in self.weight.values()) - BYTES_PENALTY
        self._build_trie()

    def _build_trie(self) -> None:
        """``steps`` has a sorted key for each beginning of a piece: the beginning before it and its last character.
        The state of a beginning is its place in ``steps`` plus 1, and ``ends`` has the id of a piece that ends there."""
        begins = {piece[:n] for piece in self.weight for n in range(1, len(piece) + 1)}
        numbers, steps = {"": 0}, []
        for size in range(1, self.longest + 1):
            for text in sorted((t for t in begins if len(t) == size), key=lambda t: (numbers[t[:-1]], t[-1])):
                numbers[text] = len(numbers)
                steps.append((numbers[text[:-1]], ord(text[-1]), text))
        self.steps = np.array([before << 21 | char for before, char, _ in steps])
        self.ends = np.array([-1] + [self.weight.get(text, (-1,))[0] for *_, text in steps])

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space that encoding puts first."""
        return b"".join(map(self.text.__getitem__, ids)).decode()[1:]


class Lattices:
    """Filtered lattices of some words. Nodes are the characters of all words in a row, as ends of pieces; an edge is
    a piece that ends at a node. Edges are sorted by node, and ``reach`` is the share of the node's weight up to and
    with this edge."""

    def __init__(self, words: list[str], pieces: Pieces):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.last_node = np.cumsum(sizes) - 1
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        begin = np.repeat(self.last_node + 1 - sizes, sizes)
        start, end, piece = self._edges(chars, np.repeat(self.last_node, sizes), pieces)
        weight = np.where(piece < 0, pieces.unlisted, pieces.log_weight[np.maximum(piece, 0)])

        place = end - begin[end]
        order = np.argsort(place * len(chars) + end)
        ways = np.zeros(len(chars))  # log of the summed weight of all ways to reach a node
        begins = start == begin[start]
        cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            now = order[a:b]
            via = weight[now] + np.where(begins[now], 0.0, ways[start[now] - 1])
            firsts = np.flatnonzero(np.diff(end[now], prepend=-1))
            ways[end[now[firsts]]] = np.logaddexp.reduceat(via, firsts)

        chance = np.exp(weight + np.where(begins, 0.0, ways[start - 1]) - ways[end])
        order = np.argsort(end + 0.5 * (1.0 - chance))  # likelier edges first: draws then need few steps
        start, end, begins = start[order], end[order], begins[order]
        share = np.cumsum(chance[order])
        lasts = np.flatnonzero(np.diff(end, append=-1))
        before = np.concatenate([[0.0], share[lasts[:-1]]]) if len(lasts) else share
        self.reach = share - np.repeat(before, np.diff(lasts, prepend=-1))
        self.reach[lasts] = 1.0
        self.first = np.concatenate([[0], lasts[:-1] + 1]) if len(lasts) else lasts
        self.back = np.where(begins, -1, start - 1)
        self.piece = piece[order]

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The edge of each node whose share of the weight holds ``chance``."""
        edge = self.first[node]
        left = np.flatnonzero(self.reach[edge] <= chance)
        while len(left):
            edge[left] += 1
            left = left[self.reach[edge[left]] <= chance[left]]
        return edge

    @staticmethod
    def _edges(chars: np.ndarray, last: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, ...]:
        """First and last character of every piece that occurs, and its id; unlisted characters get -1 - code point."""
        at, state = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        found, single = [], np.zeros(len(chars), bool)
        for length in range(pieces.longest):
            inside = at + length <= last[at]
            at, state = at[inside], state[inside]
            key = (state << 21) | chars[at + length]
            state = np.minimum(np.searchsorted(pieces.steps, key), len(pieces.steps) - 1)
            known = pieces.steps[state] == key
            at, state = at[known], state[known] + 1
            whole = pieces.ends[state] >= 0
            found.append((at[whole], at[whole] + length, pieces.ends[state[whole]]))
            if not length:
                single[at[whole]] = True
        unlisted = np.flatnonzero(~single)
        found.append((unlisted, unlisted, -1 - chars[unlisted]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _random(seeds: np.ndarray, step: int) -> np.ndarray:
    """Uniform numbers below 1, fixed by seed and step."""
    x = seeds + np.uint64((step * 0x9E3779B97F4A7C15) & (2 ** 64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(12)).astype(np.float64) * 2.0 ** -52


def sample(pieces: Pieces, texts: list[str], seeds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's ids begin (and the last one's end)."""
    words, counts = [], []
    for text in texts:
        found = WORD.findall(" " + text) if text else []
        words += found
        counts.append(len(found))
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    code: dict[str, int] = defaultdict()
    code.default_factory = code.__len__
    codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
    lattices = Lattices(list(code), pieces)
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    seed = np.repeat(np.array(seeds, np.uint64), counts) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    node = lattices.last_node[codes]
    active, steps, n_pieces = np.arange(len(words)), [], np.zeros(len(words), np.int64)
    while len(active):
        edge = lattices.draw(node, _random(seed, len(steps)))
        steps.append((active, lattices.piece[edge]))
        n_pieces[active] += 1
        node = lattices.back[edge]
        going = node >= 0
        active, node, seed = active[going], node[going], seed[going]
    ends = np.cumsum(n_pieces)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
    for step, (at, drawn) in enumerate(steps):
        ids[ends[at] - 1 - step] = drawn
    offsets = np.concatenate([[0], ends])[first]
    return _spell(ids, offsets, pieces.byte_id)


def _spell(ids: np.ndarray, offsets: np.ndarray, byte_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each unlisted character by the ids of its UTF-8 bytes."""
    unlisted = np.flatnonzero(ids < 0)
    if not len(unlisted):
        return ids, offsets
    points, which = np.unique(ids[unlisted], return_inverse=True)
    spelled = [np.frombuffer(chr(-1 - p).encode(), np.uint8) for p in points]
    sizes = np.ones(len(ids), np.int64)
    sizes[unlisted] = np.array([len(s) for s in spelled])[which]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.repeat(ids, sizes)
    table = np.array([np.pad(s, (0, 4 - len(s))) for s in spelled])
    for i in range(4):
        longer = sizes[unlisted] > i
        out[starts[unlisted[longer]] + i] = byte_id[table[which[longer], i]]
    return out, starts[offsets]


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text",
           seed: int = 0) -> DataFrame:
    """``id_col, ids, n_ids, lossless`` for every row.

    ``ids`` is a segmentation drawn with random numbers that depend only on the row's id, ``seed`` and the place in
    the text: a rerun, or another partitioning, gives the same ids. ``lossless`` tells whether decoding them gives
    the text again. Null and empty texts have no ids; rows with the same id and text get the same ids.
    """
    def batches(rows):
        for batch in rows:
            keys = [xxhash.xxh64_intdigest(str(k), seed) for k in batch.column(0).to_pylist()]
            texts = [t or "" for t in batch.column(1).to_pylist()]
            cuts, size = [0], 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= BLOCK_CHARS or i == len(texts):
                    cuts.append(i)
                    size = 0
            for a, b in zip(cuts, cuts[1:]):
                ids, offsets = sample(pieces, texts[a:b], keys[a:b])
                drawn = ids.tolist()
                same = [pieces.decode(drawn[x:y]) == text for x, y, text in zip(offsets, offsets[1:], texts[a:b])]
                yield pa.record_batch([batch.column(0)[a:b], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
                                       pa.array(np.diff(offsets)), pa.array(same)], [id_col, "ids", "n_ids", "lossless"])

    docs = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return docs.mapInArrow(batches, f"`{id_col}` {docs.schema[0].dataType.simpleString()}, ids array<int>, "
                                    "n_ids long, lossless boolean")


def decode(tokens: DataFrame, pieces: Pieces, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, text`` for every row of piece ids; null and empty lists give an empty text."""
    def batches(rows):
        for batch in rows:
            yield pa.record_batch([batch.column(0), pa.array([pieces.decode(ids or []) for ids in
                                                              batch.column(1).to_pylist()], pa.string())], [id_col, "text"])

    tokens = tokens.select(F.col(id_col), F.col(ids_col))
    return tokens.mapInArrow(batches, f"`{id_col}` {tokens.schema[0].dataType.simpleString()}, text string")
