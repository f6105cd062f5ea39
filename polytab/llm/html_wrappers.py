"""Main text of web pages, found through a wrapper for each host.

A wrapper is a union-free regular expression over a host's pages: elements in order, some optional, some repeated,
with text slots where pages differ and fixed text where they agree. It is inferred by aligning page after page:
what only some pages have becomes optional, neighbours of one kind merge into a repeated element. The wrapper shows
where the host's own text lies, and each page's text is then read from that place.
"""

from __future__ import annotations

import html as html_text
import json
import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polytab.llm.text import stored
from polytab.llm.url_filter import url_parts

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)|"
                   r"<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: An opening tag also ends an open element of these kinds, up to the nearest enclosing one that isn't listed.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ASIDE_TAGS = frozenset("head nav header footer aside form menu dialog button select".split())
ASIDE_WORDS = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|sidebar|menu|nav(?:bar|igation)?|"
    r"breadcrumbs?|header|footer|masthead|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|social|"
    r"related|recommended|comments?|replies|respond|discussion|disqus|widgets?|login|search|complementary|contentinfo)")
#: A whole class name, id or role. Names such as ``has-sidebar`` or ``comments-open`` tell of a layout or state instead.
ASIDE_NAME = re.compile(
    r"(?:(?:top|bottom|left|right|main|primary|secondary|site|global|mobile|sticky)[_-]+)*" + ASIDE_WORDS
    + r"(?:[_-]+(?:" + ASIDE_WORDS + r"|box|block|bar|area|wrap|wrapper|container|section|list|links|buttons?|form|slot|unit|"
    r"posts|articles|items|\d+))*", re.I)
MAIN_TAGS = ("article", "main")
#: Starts the digest of several fixed texts; no text of a page starts with a line feed.
DIGEST = "\n"
#: Elements that are themselves a block of text, too small to hold an article.
BLOCK_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd td th tr pre blockquote figure".split())


#: Elements nested deeper than this count as part of the one at this depth, as in browsers.
MAX_DEPTH = 200
#: Names such as ``post-17`` differ from page to page: what comes from the first digit on doesn't count.
OWN_PART = re.compile(r"[_-]*\d\S*")


class Node:
    """An element of a page or wrapper: text directly in it, and its block elements in order."""

    __slots__ = ("label", "children", "chars", "fixed", "mark", "texts")

    def __init__(self, label: str, chars: int = 0, fixed: str | None = None, mark: str = ""):
        self.label, self.chars, self.fixed, self.mark = label, chars, fixed, mark
        self.children: list[Node] = []
        self.texts: list[str] = []

    def dump(self) -> list:
        return [self.label, self.chars, self.fixed, self.mark, [c.dump() for c in self.children]]

    @staticmethod
    def load(data: list) -> Node:
        node = Node(*data[:4])
        node.children = [Node.load(c) for c in data[4]]
        return node


def parse(page: str) -> Node:
    """Tree of a page's block elements. Runs of text between block tags are ``#text`` nodes."""
    root = Node("")
    path, tags, run = [root], [""], []

    def end_run():
        if run:
            text = " ".join(html_text.unescape("".join(run)).split())
            run.clear()
            if text:
                path[-1].children.append(Node("#text", len(text), text))

    def close(n):
        end_run()
        del tags[n:], path[n:]

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                run.append(token[0])
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag in VOID:
            run.append(" ")
            if tag == "hr":
                end_run()
            continue
        if token[2]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            else:
                end_run()
            continue
        if tags[-1] in ENDS.get(tag, ("p",)):
            n = len(tags)
            while tags[n - 1] in ENDS.get(tag, ("p",)):
                n -= 1
            close(n)
        end_run()
        tags.append(tag)
        if len(path) > MAX_DEPTH:
            path.append(path[-1])
            continue
        names = OWN_PART.sub("", " ".join(m.strip("\"'") for m in NAMES.findall(token[4] or ""))).strip()
        node = Node(f"{tag}.{names}" if names else tag)
        path[-1].children.append(node)
        path.append(node)
    close(1)
    return root


@lru_cache(1 << 16)
def is_aside(label: str) -> bool:
    """Whether an element looks like a menu, an advert or another part beside the article."""
    tag, _, names = label.partition(".")
    return tag not in (*MAIN_TAGS, "html", "body") and (tag in ASIDE_TAGS
                                                        or any(map(ASIDE_NAME.fullmatch, names.split())))


def align(a: Node, b: Node, in_turn: bool = False) -> Node:
    """The wrapper that fits whatever either of two wrappers (or pages) of one element fits.

    Elements that follow each other ``in_turn`` keep a digest of their fixed texts, so that a menu whose entries are the
    same on all pages counts as fixed.
    """
    fixed = a.fixed if a.fixed == b.fixed else None
    if in_turn and a.fixed is not None and b.fixed is not None:
        fixed = DIGEST + xxhash.xxh64_hexdigest(f"{a.fixed}\n{b.fixed}")
    both = Node(a.label, a.chars + b.chars, fixed, "".join(sorted({*a.mark, *b.mark})))
    matcher = SequenceMatcher(None, [c.label for c in a.children], [c.label for c in b.children], autojunk=False)
    for kind, i, j, k, m in matcher.get_opcodes():
        if kind == "equal":
            both.children += [align(x, y, in_turn) for x, y in zip(a.children[i:j], b.children[k:m])]
        else:
            for child in a.children[i:j] + b.children[k:m]:
                child.mark = "".join(sorted({*child.mark, "?"}))
                both.children.append(child)
    return fold(both)


def fold(node: Node) -> Node:
    """Merge neighbours of one kind into a repeated element."""
    children: list[Node] = []
    for child in node.children:
        if children and children[-1].label == child.label:
            children[-1] = align(children[-1], child, in_turn=True)
            children[-1].mark = "".join(sorted({*children[-1].mark, "+"}))
        else:
            children.append(child)
    node.children = children
    return node


def as_wrapper(page: Node) -> Node:
    """A page as the narrowest wrapper that fits it."""
    page.mark = ""
    page.children = [as_wrapper(c) for c in page.children]
    return fold(page)


def expression(node: Node) -> str:
    """The wrapper as a regular expression: ``?`` for optional, ``+`` for repeated, ``*`` for both."""
    sign = {"+?": "*"}.get(node.mark, node.mark)
    body = (node.fixed if node.fixed is not None and not node.fixed.startswith(DIGEST) else "#TEXT") if node.label == "#text" else (
        f"<{node.label}>" + "".join(map(expression, node.children)) + "</>")
    return f"({body}){sign}" if sign else body


def _own_chars(node: Node) -> int:
    if node.label == "#text":
        return node.chars if node.fixed is None else 0
    return sum(map(_own_chars, node.children))


def text_way(wrapper: Node) -> list[str]:
    """Labels of the elements, from the root down, that each hold most of the host's own text.

    They aren't asides, whatever their names. On a host with a single page, all text is its own.
    """
    chars = _own_chars if _own_chars(wrapper) else _all_chars
    half, way, node = chars(wrapper) / 2, [], wrapper
    while inner := [c for c in node.children if c.label != "#text" and chars(c) > half]:
        node = inner[0]
        way.append(node.label)
    return way


def without_asides(node: Node, way: list[str]) -> Node:
    """A copy of a page or wrapper without its asides; elements on ``way`` stay."""
    copy = Node(node.label, node.chars, node.fixed, node.mark)
    for child in node.children:
        on_way = bool(way) and child.label == way[0]
        if on_way or not is_aside(child.label):
            copy.children.append(without_asides(child, way[1:] if on_way else []))
    return copy


def _articles(node: Node) -> list[Node]:
    """The outermost ``article`` and ``main`` elements."""
    if node.label.split(".")[0] in MAIN_TAGS:
        return [node]
    return [found for child in node.children for found in _articles(child)]


def content_of(page: Node, way: list[str]) -> Node:
    """A page or wrapper without asides. If all its articles are in what looks like asides, and hold more text than the
    rest, that is where the content is."""
    content = without_asides(page, way)
    if not _articles(content):
        hidden = Node("")
        hidden.children = [without_asides(a, []) for a in _articles(page)]
        if _all_chars(hidden) > _all_chars(content):
            return hidden
    return content


def main_place(content: Node) -> list[str]:
    """Labels from the root to the lowest element with all of the host's own text, in a wrapper without asides.

    Text that only some pages have is their own, too.
    """
    def own(node: Node) -> int:
        if "?" in node.mark:
            return _all_chars(node)
        return sum(map(own, node.children)) if node.label != "#text" else _own_chars(node)

    place, node = [], content
    while inner := [c for c in node.children if c.label != "#text" and 0 < own(node) == own(c)
                    and c.label.split(".")[0] not in BLOCK_TAGS and not c.mark]:
        node = inner[0]
        place.append(node.label)
    return place


def _all_chars(node: Node) -> int:
    return node.chars + sum(map(_all_chars, node.children))


def read_text(page: Node, way: list[str], place: list[str]) -> str:
    """Text blocks of all articles of a page. Without any, those at the wrapper's place, or of the whole page if it lacks
    the place."""
    page = content_of(page, way)
    found = [page]
    for label in place:
        found = [c for node in found for c in node.children if c.label == label]
    return "\n\n".join(n.fixed for top in _articles(page) or found or [page] for n in _descend(top) if n.label == "#text")


def _descend(node: Node):
    yield node
    for child in node.children:
        yield from _descend(child)


def infer_wrappers(pages: DataFrame, shards: int = 64) -> DataFrame:
    """``host, wrapper`` (JSON) from all of ``pages`` (``host, html``).

    Pages of one host are first aligned within each partition, then the partitions' wrappers in ``shards`` groups and
    at last those groups: a host with a third of all pages is shared work, and only wrappers travel.
    """
    def within(batches):
        found: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                new = as_wrapper(parse(page))
                found[host] = align(found[host], new) if host in found else new
        yield pa.record_batch({"host": pa.array(list(found), pa.string()),
                               "wrapper": pa.array([json.dumps(w.dump()) for w in found.values()], pa.string())})

    def merge(rows: pa.Table) -> pa.Table:
        whole = None
        for data in sorted(rows["wrapper"].to_pylist()):
            new = Node.load(json.loads(data))
            whole = align(whole, new) if whole else new
        return pa.table({"host": [rows["host"][0].as_py()], "wrapper": [json.dumps(whole.dump())]})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(within, schema)
    shard = F.pmod(F.xxhash64("wrapper"), F.lit(shards)).alias("shard")
    return (parts.groupBy("host", shard).applyInArrow(merge, schema).groupBy("host").applyInArrow(merge, schema))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` for every row.

    ``text`` holds the article's blocks in page order, joined by two line feeds, with character references decoded
    and white space inside a block as single spaces. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments are left out, unless most of the host's own text lies in them. A null or empty page, or one without an article text, gives an empty
    text. A page without a host shares a wrapper with the others of that kind.
    """
    rows = pages.select(F.col(id_col), F.col(url_col), url_parts(F.col(url_col))[0].alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def places(batches):
        for batch in batches:
            wrappers = [Node.load(json.loads(w)) for w in batch["wrapper"].to_pylist()]
            ways = [text_way(w) for w in wrappers]
            found = [main_place(content_of(w, way)) for w, way in zip(wrappers, ways)]
            labels = pa.list_(pa.string())
            yield pa.record_batch({"wrapper_host": batch["host"], "way": pa.array(ways, labels),
                                   "place": pa.array(found, labels)})

    def read(batches):
        for batch in batches:
            texts = [read_text(parse(page), way, place) for page, way, place in
                     zip(*(batch[c].to_pylist() for c in ("html", "way", "place")))]
            yield pa.record_batch({id_col: batch[id_col], url_col: batch[url_col], "text": pa.array(texts, pa.string())})

    found = stored(infer_wrappers(rows.where("html != ''")).mapInArrow(
        places, "wrapper_host string, way array<string>, place array<string>"), "page-wrappers")
    placed = rows.join(found, F.col("host") == F.col("wrapper_host"), "left").select(
        id_col, url_col, "html", *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("way", "place")])
    types = {f.name: f.dataType.simpleString() for f in placed.schema}
    return (placed.mapInArrow(read, f"`{id_col}` {types[id_col]}, `{url_col}` {types[url_col]}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
