"""Phrases, source differences and token files, each against a plain Python version, with odd rows."""

import collections
import glob
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from polytab.llm import phrase_trees, source_divergence, token_files
from polytab.llm.queries import BYTE_MODEL

SCHEMA = "doc_id long, lang string, source string, text string, n long, part int, value long, ids string, term string"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: frequent phrases, blanks, null cells, a repeated row and a very long text."""
    rng = random.Random(3)
    words = ["New", "York", "city", "the", "of", "été", "Ärger", "naïve-x", "don't", "a1b", "to", "be", "or", "not"]

    def text(n):
        return "".join(rng.choice(["new york city", "of the", *words]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])
                       for _ in range(n))

    found = [(i, rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "c", None]), text(rng.randrange(1, 80)))
             for i in range(150)]
    return found + [found[7], (150, "en", "only blanks", " \n\t"), (151, "de", "alone", None), (152, "fr", "b", ""),
                    (153, "en", "a", text(20_000)), (-4, "en", "b", "x\n\n  y \x1c z\r\n"), (None, "en", "c", "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, "x", "y") for r in rows], SCHEMA)


def counted_phrases(rows):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, _, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for m in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i:i + m]) for i in range(len(w) - m + 1))
    return counts, words


def test_phrases(docs, rows, monkeypatch):
    counts, words = counted_phrases(rows)
    want = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= 10}
        inside = {s for p, a in found.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * found[s]}
        ranked = []
        for p in found.keys() - inside:
            a = c[p]
            score, _, l, r = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        want += [(lang, i, p.decode(), -a, l, r, words[lang], -score)
                 for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:30], 1)]
    assert len(want) > 60
    assert sorted(map(tuple, phrase_trees.mine_phrases(docs, top=30).collect())) == sorted(want)
    # many small groups and blocks, so that frequent prefixes are extended and their counts come from several groups
    monkeypatch.setattr(phrase_trees, "GROUP_BYTES", 5000)
    monkeypatch.setattr(phrase_trees, "BLOCK_WORDS", 700)
    assert len(phrase_trees.frequent_prefixes(docs.selectExpr("'en' AS lang", "CAST(ifnull(text, '') AS binary) AS text"), 30)) > 20
    assert sorted(map(tuple, phrase_trees.mine_phrases(docs, top=30).collect())) == sorted(want)


def test_phrases_of_empty_table(docs):
    assert phrase_trees.mine_phrases(docs.limit(0)).collect() == []


def source_audit(rows, min_docs):
    counts, in_docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        in_docs[lang or ""].update(set(found))

    def f(p, q):
        return (p - q) ** 2 // (p + q)

    want = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        whole = shares(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(f(p[t], own[o][t]) for t in kept), o.encode()) for o in own if o != s)
            marks = sorted((-f(p[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t])[:10]
            want += [(lang, s, part, item.decode(), -v, i) for part, found in (("pair", pairs), ("term", marks))
                     for i, (v, item) in enumerate(found, 1)]
    return sorted(want)


def test_source_differences(docs, rows, monkeypatch):
    want = source_audit(rows, 10)
    assert {("en", "only blanks"), ("", "a")} <= {r[:2] for r in want}
    assert sorted(map(tuple, source_divergence.audit_sources(docs).collect())) == want
    monkeypatch.setattr(source_divergence, "BLOCK_WORDS", 500)
    monkeypatch.setattr(source_divergence, "SLICE_WORDS", 1)
    assert sorted(map(tuple, source_divergence.audit_sources(docs, min_docs=2).collect())) == source_audit(rows, 2)
    assert source_divergence.audit_sources(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)


def test_token_files(spark, docs, rows, model, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 30_000)
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 2_000)
    token_files.write_tokens(docs, str(tmp_path / "out"), model)
    tokens = token_files.read_tokens(spark, str(tmp_path / "out"))
    tokenizer, want, start = Tokenizer.from_file(model), [], 0
    for i, *_, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, tokens.collect()), key=lambda r: r[1]) == want
    sums = [(i, a, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, a, n, ids in want]
    assert sorted(map(tuple, token_files.with_checksums(tokens).collect()), key=lambda r: r[1]) == sums

    # several files in order of ids; counts can be read without tokens, and pages are indexed
    files = [pq.ParquetFile(f) for f in sorted(glob.glob(str(tmp_path / "out/tokens/part-*")))]
    ids = [f.read(["doc_id"])["doc_id"].to_pylist() for f in files]
    assert len(files) > 3 and sum(ids, []) == [w[0] for w in want]
    column = files[0].metadata.row_group(0).column(3)
    assert column.path_in_schema.startswith("ids") and "RLE_DICTIONARY" in column.encodings and column.has_offset_index
    plan = tokens.select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_token_files_without_rows(spark, docs, model, tmp_path):
    token_files.write_tokens(docs.limit(0), str(tmp_path / "out"), model)
    assert token_files.with_checksums(token_files.read_tokens(spark, str(tmp_path / "out"))).collect() == []


def test_token_lists_equal_those_of_whole_texts(model):
    with open(model, encoding="utf-8") as file:
        text_model = file.read()
    tokenizer, rng = Tokenizer.from_file(model), random.Random(1)
    texts = ["".join(rng.choice([" ", " ", "\n", "\t", "\x1c", "　", " ", "a", "I'll", "é", "7", "!", "漢", "\x85"])
                     for _ in range(rng.randrange(30))) for _ in range(3000)]
    assert token_files.token_lists(pa.array(texts), text_model).to_pylist() == [
        [*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_found_again_stay_known(model, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_SPANS", 40)
    with open(model, encoding="utf-8") as file:
        text_model = file.read()
    tokenizer, known = Tokenizer.from_file(model), token_files.Encoder(text_model, 7)
    monkeypatch.setattr(token_files, "encoder", lambda *_: known)
    for n in range(9):
        texts = ["often used\n, " + " ".join(f"once{n}-{i}" for i in range(30)), "  ", "often  kept"]
        assert token_files.token_lists(pa.array(texts), text_model, 7).to_pylist() == [
            [*e.ids, 7] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert {"often", " used\n,"} <= known.numbers.keys() and len(known.numbers) < 110


def test_words_beside_marks_are_encoded_once(model, monkeypatch):
    """Made-up texts: each word comes with many different marks and line ends behind it."""
    with open(model, encoding="utf-8") as file:
        text_model = file.read()
    tokenizer, known, given = Tokenizer.from_file(model), token_files.Encoder(text_model, 0), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    known.tokenizer = Counting()
    monkeypatch.setattr(token_files, "encoder", lambda *_: known)
    words = ["".join(w) for w in itertools.product("bdfgk", "aeiou", "lmnrs", "té")]
    texts = ["- " + " ".join(w + mark for w in words) for mark in ["", ".", ",", "!?", ";", ".\n-", ":", ")"]]
    assert token_files.token_lists(pa.array(texts), text_model).to_pylist() == [
        [*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert sum(map(len, given)) < 1.1 * len(texts[0])


def test_token_lists_around_marks_and_added_tokens(model):
    with open(model, encoding="utf-8") as file:
        text_model = file.read()
    tokenizer, rng = Tokenizer.from_file(model), random.Random(2)
    pieces = [" ", " ", "\n", "\r\n", "\xa0", "\u3000", "a", "Ab", "'s", "'", "é", "×", "÷.", "«", "7", ".", "-", "!?", "か", "ж",
              "<|endoftext|>", "<|", "|>", "\x00"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(5000)]
    assert token_files.token_lists(pa.array(texts)[3:], text_model).to_pylist() == [
        [*e.ids, 0] for e in tokenizer.encode_batch(texts[3:], add_special_tokens=False)]
