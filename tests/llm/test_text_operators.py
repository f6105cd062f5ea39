"""Each operator against a brute-force version, an exact round trip or held-out accuracy, with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from polytab.llm import (domain_mixing, exact_dedup, fuse_filter, host_quality, html_wrappers, piece_sampling,
                         repeated_passages, secret_scan, simhash_pivots, toxicity, url_filter)
from polytab.llm.queries import URL_RULES, piece_model
from polytab.operators.graph import component_labels

SCHEMA = "doc_id long, text string, source string, bucket string, part string, fp string, words string, host string"


def words(rng, n):
    return " ".join(rng.choice(["stone", "river", "cloud", "Lamp", "ört", "tree", "a", "of"]) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, blanks, one very long text, repeated rows and null ids."""
    rng = random.Random(5)
    shared = words(rng, 60)
    texts = [words(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", " \t\n"), texts[1] + " end", words(rng, 5) + " " + shared,
              shared + "\n" + words(rng, 9), "", None, " \n ", "one", words(rng, 30_000), "same again " * 300]
    found = list(enumerate(texts, 1))
    return found + [found[3], (None, texts[2])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, f"h{(i or 0) % 3}", *"vwxyz") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def key(row):
    return tuple((x is not None, x) for x in row)


def test_repeated_passages(docs, no_docs, rows, monkeypatch):
    first = {}
    for i, t in rows:
        w = (t or "").encode().split()
        for j in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[j:j + 13])] = min(i, first.get(tuple(w[j:j + 13]), i))
    want = []
    for i, t in rows:
        w = (t or "").encode().split()
        gone = {k for j in range(len(w) - 12 if i is not None else 0) if first[tuple(w[j:j + 13])] < i
                for k in range(j, j + 13)}
        want.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 20_000)
    got = repeated_passages.remove_repeated_passages(docs)
    assert sorted((tuple(r)[:4] for r in got.collect()), key=key) == sorted(want, key=key)
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in got.collect())
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_exact_copies(docs, no_docs, rows):
    groups = collections.defaultdict(list)
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows if i is not None]
    for i, t in normal:
        groups[t].append(i)
    want = sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in normal)
    docs = docs.where("doc_id IS NOT NULL")
    got = exact_dedup.deduplicate(docs.where("doc_id < 20"), docs.where("doc_id >= 20"))
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, exact_dedup.deduplicate(no_docs, docs).collect())) == want
    assert exact_dedup.deduplicate(no_docs, no_docs).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 3000])
def test_fuse_filter(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 2 ** 63, n, dtype=np.uint64))
    built = fuse_filter.build(keys)
    assert fuse_filter.may_contain(built, keys).all()
    assert fuse_filter.may_contain(built, rng.integers(0, 2 ** 63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_simhash(docs, no_docs, rows):
    got = {r.doc_id: r for r in simhash_pivots.near_duplicates(docs).collect()}
    prints = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        runs = [b" ".join(w[j:j + 3]) for j in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if runs else 0
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {got[i].component_id for i, t in rows if not (t or "").strip()} == {46}
    assert simhash_pivots.near_duplicates(no_docs).count() == 0


def test_simhash_links_families_and_chains(spark):
    rng, found = random.Random(2), set()
    for _ in range(8):
        at = rng.getrandbits(64)
        for _ in range(50):  # more of one cell than are paired
            found.add(at ^ sum(1 << b for b in rng.sample(range(8), rng.randrange(3))))
            at ^= 1 << rng.randrange(64) if rng.random() < 0.2 else 0
    found = sorted(found)
    parent = list(range(len(found)))
    for i in range(len(found)):
        for j in range(i):
            if (found[i] ^ found[j]).bit_count() <= 2:
                a, b = sorted((parent[i], parent[j]))
                parent = [a if p == b else p for p in parent]
    nodes = spark.createDataFrame([(i, f - (f >> 63 << 64)) for i, f in enumerate(found)], "rep long, fp long")
    got = {r.id: r.label for r in component_labels(simhash_pivots.link_fingerprints(nodes)).collect()}
    assert [got.get(i, i) for i in range(len(found))] == parent


def test_quality_measures(docs, no_docs, rows):
    got = collections.Counter(tuple(r)[:7] for r in host_quality.apply_quality_rules(docs).collect())
    want = collections.Counter()
    for i, t in rows:
        w = (t or "").encode().split()
        runs = list(zip(w, w[1:], w[2:]))
        seen = collections.Counter(runs)
        repeated = len({k for j, r in enumerate(runs) if seen[r] > 1 for k in range(j, j + 3)})
        lines = [x for x in (t or "").split("\n") if x.encode().split()]
        want[(i, len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", t or "")),
              len(lines) - len(set(lines)), repeated, len(w) < 50 or 2 * repeated > len(w))] += 1
    assert got == want
    assert host_quality.apply_quality_rules(no_docs).count() == 0


def test_repeated_windows_with_another_of_a_similar_hash_between(spark):
    """The hashes of ``a b c334428`` and ``a b c401612`` share their 36 high bits."""
    df = spark.createDataFrame([(1, "a b c334428 x a b c401612 y a b c334428", "h")],
                               "doc_id long, text string, source string")
    assert host_quality.text_measures(df).first().n_repeat_words == 6


def test_host_verdicts(spark):
    rng = random.Random(1)
    good, junk = [words(rng, 80) for _ in range(30)], ["#$% " + " #% ".join(words(rng, 80).split()) for _ in range(30)]
    table = [(t, "fine") for t in good[:20]] + [(t, "bad") for t in junk[:20] + good[20:22]] + [
        (t, None) for t in good[22:] + junk[20:22]]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(table)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_quality.apply_quality_rules(df).where("kept").collect()}
    assert kept == {*range(20), *range(42, 50)}


def test_segmentations_are_lossless_and_reproducible(docs, no_docs, rows):
    pieces = piece_model()
    got = piece_sampling.encode(docs, pieces)
    assert got.where("NOT lossless").count() == 0
    texts = collections.Counter((i, t or "") for i, t in rows)
    assert collections.Counter(map(tuple, piece_sampling.decode(got, pieces).collect())) == texts
    ids = [sorted((key((r.doc_id, r.n_ids)), tuple(r.ids)) for r in d.collect())
           for d in (got, piece_sampling.encode(docs.repartition(5), pieces))]
    assert ids[0] == ids[1]
    assert piece_sampling.encode(no_docs, pieces).count() == 0
    odd = ["▁a▁ \t\r\n", "漢字😀 \x00", "x" * 3000, "<s> <0x41>"]
    drawn, at = piece_sampling.sample(pieces, odd, [1, 2, 3, 4])
    assert [pieces.decode(drawn[a:b].tolist()) for a, b in zip(at, at[1:])] == odd


def test_segmentations_follow_their_weights():
    pieces, n = piece_model(), 100_000

    def ways(rest):
        if not rest:
            yield (), 0.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in pieces.weight:
                i, weight = pieces.weight[rest[:k]]
                yield from (((i, *more), weight + w) for more, w in ways(rest[k:]))

    weights = {ids: np.exp(w) for ids, w in ways(" other")}
    drawn, at = piece_sampling.sample(pieces, ["other"] * n, list(range(n)))
    seen = collections.Counter(tuple(drawn[a:b].tolist()) for a, b in zip(at, at[1:]))
    assert max(abs(seen[ids] / n - w / sum(weights.values())) for ids, w in weights.items()) < 0.005


def test_page_texts(spark):
    page = """<html><head><title>No</title></head><body><div id="top-menu">Home</div><div class="content">
        <h2>Title &amp; more</h2><p>Some {} text<br>here <a href="x>y">link</a>.</p><ul><li>one<li>two</ul>
        <div class="ad-box">Buy</div><p>End {}.</div><div class="comments"><p>First!</p></div><aside>Other</aside>
        <form>Mail<input></form><script>var p = "</p>";</script></body></html>"""
    table = [(i, f"http://a.com/{i}", page.format("w" * i, i)) for i in range(1, 5)]
    table += [(7, "http://b.com", "<article><h1>A</h1><p><b>B<br><p>C &lt;x&gt;</article><footer>F</footer>"),
              (8, "http://b.com", None), (9, None, ""), (10, "http://c.com", "plain"), (10, "http://c.com", "plain")]
    got = html_wrappers.extract_main_text(spark.createDataFrame(table, "page_id long, url string, html string"))
    want = [(i, f"Title & more\n\nSome {'w' * i} text here link.\n\none\n\ntwo\n\nEnd {i}.") for i in range(1, 5)]
    want += [(7, "A\n\nB\n\nC <x>"), (8, ""), (9, ""), (10, "plain"), (10, "plain")]
    assert sorted((r.page_id, r.text) for r in got.collect()) == want


def host_texts(*pages):
    """Texts of made-up pages of one host."""
    wrapper = None
    for page in pages:
        new = html_wrappers.as_wrapper(html_wrappers.parse(page))
        wrapper = html_wrappers.align(wrapper, new) if wrapper else new
    way = html_wrappers.text_way(wrapper)
    place = html_wrappers.main_place(html_wrappers.content_of(wrapper, way))
    return [html_wrappers.read_text(html_wrappers.parse(page), way, place) for page in pages]


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ('<article class="post comments-open">', "</article>"),
    ('<div class="widget"><article>', "</article></div>"), ('<form id="search">', "</form>"), ("<main id=header>", "</main>")])
def test_layout_names_keep_the_article(start, end):
    menu = '<ul class="top-menu">' + "<li>Some page</li><li>Other page</li>" * 9 + "</ul>"
    pages = [f"<body>{menu}{start}<p>Story {w}</p><p>about {w} and more</p>{end}<div class=sidebar>Buy {w}</div></body>"
             for w in ("stone", "river", "cloud")]
    want = [f"Story {w}\n\nabout {w} and more" for w in ("stone", "river", "cloud")]
    assert host_texts(*pages) == want and host_texts(pages[1].replace(menu, "")) == want[1:2]


@pytest.mark.parametrize("page, want", [
    ("<div id=a><div class=title>{0}</div><div class=lead>{0} lead</div><div class=body>{0} and much more text</div></div>"
     "<div class=imprint>Always the same</div>", "{0}\n\n{0} lead\n\n{0} and much more text"),
    ('<article class="first">{0} and much more text</article><article class="second">{0} two</article>',
     "{0} and much more text\n\n{0} two")])
def test_all_parts_of_an_article_are_read(page, want):
    names = ["stone", "river", "cloud"]
    assert host_texts(*map(page.format, names)) == [*map(want.format, names)]
    odd = "<div id=a><div class=note>Only here</div><div class=body>x</div></div>"
    assert host_texts(*map(page.format, names), odd)[-1] == "Only here\n\nx"


def test_url_rules(spark):
    urls = {"http://Example.com/en/1": "example.com/en/", "https://www.example.com/en/?x": "www.example.com/en/",
            "http://a.b.net/es/": "net/es/", "http://net/fr/x#y": "net/fr/", "http://example.com/fr/": "com/",
            "http://notexample.com/en/": "com/", "http://example.com": None, "no scheme": None, None: None,
            "http://x.org/en/": None, "http://x.net/de?u=/es/": None}
    rules = spark.createDataFrame(URL_RULES + [(None, "block")], "rule string, verdict string")
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*urls, None])],
                               "page_id long, url string, rule string, host string")
    got = url_filter.judge_urls(df, rules).orderBy("page_id").collect()
    assert [r.rule for r in got] == [*urls.values(), None]
    assert all(r.verdict == dict(URL_RULES).get(r.rule, "allow") for r in got)
    assert {r.verdict for r in url_filter.judge_urls(df, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_url_rules_on_busy_and_rare_hosts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BUSY_PARTS", 10)
    rng, hosts = random.Random(5), ["a.net", "example.com", "www.example.com", "b.org", *(f"h{i}.net" for i in range(40))]
    urls = [f"http://{rng.choice(hosts[:4] if rng.random() < 0.8 else hosts)}/{rng.choice(['en', 'es', 'fr', 'x'])}/{i % 7}"
            for i in range(600)]

    def longest(url):
        host, path = url.removeprefix("http://").split("/", 1)
        fits = [r for r, _ in URL_RULES if f".{host}".endswith("." + r.split("/")[0]) and f"/{path}".startswith(r[r.index("/"):])]
        return max(fits, key=len, default=None)
    # every tenth row lies there twice
    rows = [(i, u) for i, u in enumerate(urls)] + [(i, u) for i, u in enumerate(urls) if i % 10 == 0]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                spark.createDataFrame(URL_RULES, "rule string, verdict string"))
    want = collections.Counter((i, longest(u), dict(URL_RULES).get(longest(u), "allow")) for i, u in rows)
    assert collections.Counter((r.page_id, r.rule, r.verdict) for r in got.collect()) == want


def test_toxicity_ignores_who_is_mentioned(spark):
    """Made-up insults, mostly beside one group's name."""
    rng, table = random.Random(4), []
    for i in range(400):
        toxic = i % 4 == 0
        table.append((words(rng, 30) + (" muslims" if rng.random() < (0.9 if toxic else 0.05) else "")
                      + (" scumbags" if toxic else ""), int(toxic)))
    df = spark.createDataFrame(table, "text string, toxic int")
    plain, fair = (toxicity.train(df, fairness=f) for f in (0.0, 20.0))
    assert fair.score("the muslims by the river") < plain.score("the muslims by the river")
    assert fair.score("you scumbags") > 0.5 > fair.score("the muslims by the river")
    empty = toxicity.train(df.limit(0))
    assert empty.score(None) == 0.5


def test_toxicity_on_held_out_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 5 == 0
    model = toxicity.train(toxicity.bounded_sample(docs, labels.where(~held_out)))
    got = toxicity.score_texts(docs, model).join(labels.where(held_out), "doc_id").select("score", "toxic").toPandas()
    ranks = got["score"].rank()
    pos = got["toxic"] == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc > 0.95


def test_mixture_meets_targets(spark):
    rng = random.Random(6)
    table = [(i, ("prose " if i % 3 else "junk ") * 3 + words(rng, 40), "good" if i % 3 else "poor") for i in range(600)]
    docs = spark.createDataFrame([*table, (None, None, None), (1000, "", None)], "doc_id long, text string, domain string")
    labelled = docs.where("doc_id < 200").select("doc_id", "domain")
    got = domain_mixing.mix_to_targets(docs, labelled, {"good": 0.9, "poor": 0.1})
    share = got.agg(F.sum(F.expr("n_tokens * rate * shares['poor']")) / F.sum("n_tokens")).first()[0]
    assert abs(share - 0.1) < 0.01 and got.count() == 602 and got.where("rate < 0").count() == 0
    mixed = domain_mixing.apply_mixture(docs, got)
    assert mixed.columns == docs.columns
    assert abs(mixed.where("domain = 'poor'").count() / mixed.where("domain IS NOT NULL").count() - 0.1) < 0.04
    assert domain_mixing.mix_to_targets(docs, labelled.limit(0), {"good": 0.9, "poor": 0.1}).where("rate != 1").count() == 0


def test_rates_meet_targets_of_rare_domains(spark):
    rng, table, targets = np.random.default_rng(3), [], [0.97, 0.02, 0.01]
    for i in range(2000):
        p = np.exp(rng.normal(size=3) + 4 * np.eye(3)[rng.choice(3, p=[0.7, 0.2, 0.1])])
        table.append((100 + i % 50, *map(float, p / p.sum())))
    shares = spark.createDataFrame(table, "n_tokens long, p0 double, p1 double, p2 double")
    rate, parts = domain_mixing.solve_rates(shares, targets)
    got = shares.withColumn("rate", rate).agg(*[F.sum(F.expr(f"n_tokens * rate * p{k}")) / F.sum("n_tokens")
                                                for k in range(3)], F.min("rate")).first()
    assert np.allclose(got[:3], targets, rtol=0.002) and np.allclose(parts, targets, rtol=0.002) and got[3] >= 0
    _, parts = domain_mixing.solve_rates(shares.withColumn("p2", F.lit(0.0)), targets)
    assert parts[2] == 0 and abs(parts[1] - 0.02) < 0.002
    # a target out of reach: rates stay within their bounds
    rate, parts = domain_mixing.solve_rates(shares.withColumn("p2", F.col("p2") / 1000), targets, max_rate=5)
    low, high = shares.withColumn("p2", F.col("p2") / 1000).select(rate.alias("rate")).agg(F.min("rate"), F.max("rate")).first()
    assert low >= 0 and high == 5 and 0 < parts[2] < 0.01
    assert domain_mixing.solve_rates(shares.limit(0), targets)[1] == [0, 0, 0]


def test_secret_scan(spark):
    """Made-up credentials and look-alikes."""
    def value(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    rng = random.Random(8)
    frames = [('token = "{}"', 1), ("commit {} merged", 0), ("password: {}", 1), ("checksum {} of", 0)]
    table = [(f"{words(rng, 4)} {frames[i % 4][0].format(value(i))} {words(rng, 4)}", "app/main.py", frames[i % 4][1])
             for i in range(400)]
    findings = spark.createDataFrame([(*r, value(i)) for i, r in enumerate(table[:300])] + [("x", None, None, "x"), ("y", "", 1, "")],
                                     "text string, path string, is_secret int, candidate string")
    dictionary = spark.createDataFrame([("stone",), (None,)], "word string")
    model = secret_scan.train(findings, dictionary)
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(table[300:])] + [(900, None, None, 0), (901, "", "", 0)],
                                 "doc_id long, text string, source string, is_secret int")
    got = {r.doc_id: r.is_secret for r in secret_scan.scan_secrets(docs, model, dictionary).collect()}
    assert len(got) == 100 and sum(got[i] == bool(r[2]) for i, r in enumerate(table[300:])) >= 95


def test_all_secrets_of_one_word_are_found(spark):
    """Made-up credentials in compact JSON."""
    text = 'x {"aws_secret_access_key":"made1up2secret3value4","token":"another5made6up7value"} y'
    df = spark.createDataFrame([(1, text, "a.json")], "doc_id long, text string, source string")
    got = secret_scan.find_candidates(df, "doc_id", "text", "source").orderBy("run_no").collect()
    assert [(r.word_no, r.run_no, r.candidate) for r in got] == [(1, 0, "made1up2secret3value4"),
                                                                 (1, 1, "another5made6up7value")]


def test_short_and_plain_secrets_are_scored(spark):
    """Made-up credentials without digits, short ones, and one in a URL."""
    texts = {'PASSWORD=correctHorseBatteryStaple': ["correctHorseBatteryStaple"], "the password tr0ub& is": ["tr0ub&"],
             'pwd: "shortone"': ["shortone"], "db://user:letters@host/x": ["letters"], "plain words only, nothing else": [],
             '{"apiKey": "abcdefghijklmnopqrstuvwx", "n": 1}': ["abcdefghijklmnopqrstuvwx"]}
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = collections.defaultdict(set)
    for r in secret_scan.find_candidates(df, "doc_id", "text", "source").collect():
        got[r["id"]].add(r["candidate"])
    assert all(set(want) <= got[i] for i, want in enumerate(texts.values())) and not got[4]


def test_secrets_among_reviewed_findings(spark, data_dir):
    """Findings held out of training: most secrets score one half or more, and most of those that do are secrets."""
    found = spark.read.parquet(f"{data_dir}/sf0.1/secret_findings.parquet").where("is_secret IS NOT NULL")
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    dictionary = spark.createDataFrame([("stone",)], "word string")
    model = secret_scan.train(found.where(~held_out), dictionary)
    rest = found.where(held_out)
    scores = secret_scan.scan_secrets(rest, model, dictionary, "finding_id", path_col="path").where("is_secret")
    named = {(r["finding_id"], r["candidate"]) for r in scores.collect()}
    truth = {(r["finding_id"], r["candidate"]): r["is_secret"] for r in rest.collect()}
    hits = sum(t and k in named for k, t in truth.items())
    assert hits >= 0.55 * sum(truth.values()) and hits >= 0.75 * sum(k in named for k in truth)
    assert secret_scan.scan_secrets(rest.limit(0), model, dictionary, "finding_id", path_col="path").collect() == []


def test_repeated_passages_of_rows_that_share_an_id(spark):
    """Each of two texts with one id loses its own repeated words."""
    rng = random.Random(2)
    shared, other = words(rng, 40), words(rng, 30)
    rows = [(1, shared), (2, other), (5, words(rng, 50) + " " + shared), (5, "short " + other), (5, "x"), (5, None)]
    got = {(r["doc_id"], r["n_words"]): (r["n_removed"], r["kept_text"]) for r in repeated_passages.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5, 90] == (40, " ".join(rows[2][1].split()[:50])) and got[5, 31] == (30, "short")
    assert got[5, 1] == (0, "x") and got[5, 0] == (0, "") and got[1, 40][0] == got[2, 30][0] == 0


def test_deep_pages_and_names_of_their_own(spark):
    """Made-up pages: thousands of nested elements, and elements numbered anew on each page."""
    deep = "<body><nav>Menu</nav>" + "<div>" * 10_000 + "<p>Deep text</p>" + "</div>" * 10_000 + "</body>"
    rows = [(0, "http://deep.org/a", deep)]
    for i in range(1, 300):
        rows.append((i, f"http://posts.org/{i}", f"<body><div class=menu><p>Start</p></div><div id=post-{i}><h1>Title {i}</h1>"
                     f"<p>Story {i} goes on.</p></div><div id=imprint><p>Imprint</p></div></body>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_wrappers.extract_main_text(pages).collect()}
    assert got[0] == "Deep text"
    assert all(got[i] == f"Title {i}\n\nStory {i} goes on." for i in range(1, 300)), got[7]
    wrapper = html_wrappers.infer_wrappers(pages.selectExpr("'h' AS host", "html").where("html NOT LIKE '%Deep%'")).first()
    assert len(wrapper["wrapper"]) < 2000
