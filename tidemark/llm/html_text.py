"""Main text of web pages by removal of site templates.

Every element subtree, inside the article too, gets a hash of its tag and text.
Spark counts on how many pages of a host each one stands; subtrees that recur
on pages with a text of their own are the site's template and are deleted. Copies
of a page have none, so what they share stays. Inside an article only what stands
on most pages of the site and on no other site is template: authors repeat sentences,
too. Menus, footers, adverts and the like are also known by tag, role or class, since
a page may show one that no other has.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.url_rules import host_of
from tidemark.storage import materialize

#: Least number of a host's pages from which a subtree counts as template.
RECURRING = 5
#: Bits that mark the pages with something to delete, 16 MB for any number of pages.
_SPOTS = 1 << 27
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<([/!?]?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
#: Elements that hold no markup: all up to their closing tag, or else to the page's end, is skipped.
RAW = {"script", "style", "textarea", "title"}
#: Elements that are deleted if their own closing tag ends them; an unclosed one deletes nothing.
UNSHOWN = {"template", "noscript", "iframe", "svg", "object", "select", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    *("address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt"),
    *("fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html"),
    *("li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"),
}
#: An element of the first kind ends an open one of the second, up to a container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"table", "ul", "ol", "dl", "menu"}
#: Parts of lists and tables; in an article they recur by chance and go only with the whole list or table.
PARTS = {"li", "dt", "dd", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
#: Elements, roles and class or id words that mark what is not the article.
OTHER_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "head", "search"}
OTHER_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "alert", "dialog", "alertdialog", "form", "menu", "menubar"}
OTHER_WORDS = {
    *("ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments"),
    *("consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice"),
    *("popup", "promo", "related", "replies", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"),
}
#: A class like has-sidebar says what the page has, not what the element is.
_SAYS_WHAT_ELSE = re.compile(r"(?:has|no|with|without|not|hide|show)[-_]")
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OTHER_TAGS or (tag == "header" and not in_article):
        return True
    if "=" not in attributes and "hidden" not in attributes or tag in ("html", "body", "main"):
        return False
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in values or values.get("role") in OTHER_ROLES:
        return True
    names = [] if tag == "article" else f"{values.get('class', '')} {values.get('id', '')}".split()
    if tag not in BLOCKS:
        # Within a sentence only a whole name counts: a share-link can be one of its words.
        return bool(OTHER_WORDS.intersection(names))
    return any(OTHER_WORDS.intersection(re.split(r"[^a-z0-9]+", name)) for name in names if not _SAYS_WHAT_ELSE.match(name))


@dataclass(slots=True)
class _Piece:
    """Text between two tags: the block it belongs to, its level, and whether it stays.

    An article within a form or a list of comments is ``doubtful``: it counts only on
    a page that has no other.
    """

    block: int
    level: int
    text: str
    words: str
    kept: bool = True
    doubtful: bool = False


@dataclass(slots=True)
class _Element:
    """An open element, the pieces and subtrees before it, and what is known of its content."""

    tag: str
    pieces: int
    subtrees: int
    other: bool
    level: int
    holds_article: bool = False
    counted: int = 0


@dataclass(slots=True)
class _Subtree:
    """An ended subtree: its hash, level, and characters that no subtree inside it has."""

    key: int
    level: int
    chars: int


class _Page:
    """One pass over a page: pieces of text, and the hash of each subtree."""

    def __init__(self, template: set[int]):
        self.template = template
        self.subtrees: list[_Subtree] = []
        self.pieces: list[_Piece] = []
        self.open: list[_Element] = []
        self.block = 0

    def level(self) -> int:
        """2 inside an article, 1 inside the main element, else 0."""
        return self.open[-1].level if self.open else 0

    def add(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.pieces.append(_Piece(self.block, self.level(), text, " ".join(text.split())))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            if next((x.tag for x in self.open[:-9:-1] if x.tag == "p" or x.tag in UNSHOWN), None) == "p":
                self.end("p")
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag in CONTAINERS or tag not in ENDS:
                    break
                if self.open[k].tag in ENDS[tag]:
                    self.end(self.open[k].tag)
            self.block += 1
        elif tag == "br":
            self.add(" ")
        if tag not in VOID and not (tag in ("svg", "math") and attributes.endswith("/")):
            level = max(self.level(), 2 * (tag == "article"), int(tag == "main"))
            self.open.append(_Element(tag, len(self.pieces), len(self.subtrees), _is_other(tag, attributes, self.level() == 2), level))

    def end(self, tag: str) -> None:
        if not any(x.tag == tag for x in self.open):
            return
        while self.close(tag) != tag:
            pass

    def close(self, tag: str | None) -> str:
        """End the innermost element, by the closing tag of that name if any, and return its own name."""
        element = self.open.pop()
        if element.tag in BLOCKS:
            self.block += 1
            self.hash(element)
        if element.other or (element.tag in UNSHOWN and element.tag == tag):
            inside = [x for x in self.pieces[element.pieces :] if x.level and element.other and not element.level]
            self.pieces[element.pieces :] = inside
            for piece in inside:
                piece.doubtful = True
            if inside and self.open:
                self.open[-1].holds_article = True
            for subtree in self.subtrees[element.subtrees :]:
                subtree.chars = 0
        elif self.open:
            self.open[-1].counted += element.counted
            self.open[-1].holds_article |= element.holds_article or element.tag in ("article", "main")
        return element.tag

    def hash(self, element: _Element) -> None:
        """Note an ended subtree, and delete it if it belongs to the template."""
        if element.holds_article or element.tag in ("html", "body", "article", "main") or (element.level and element.tag in PARTS):
            return
        inside = self.pieces[element.pieces :]
        words = [x.words for x in inside if x.words]
        if words:
            # The last bit tells subtrees inside an article or main element.
            key = (xxhash.xxh3_64_intdigest("\n".join([element.tag, *words])) - (1 << 63)) & -2 | (element.level > 0)
            chars = sum(map(len, words))
            self.subtrees.append(_Subtree(key, element.level, chars - element.counted))
            element.counted = chars
            if key in self.template:
                for piece in inside:
                    piece.kept = False

    def read(self, page: str) -> None:
        at = 0
        while token := _TOKEN.search(page, at):
            self.add(page[at : token.start()])
            at, (kind, tag) = token.end(), (token[1], (token[2] or "").lower())
            if kind == "/":
                self.end(tag)
            elif tag in RAW and not kind:
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            elif tag and not kind:
                self.start(tag, token[3])
        self.add(page[at:])
        while self.open:
            self.close(None)
        if any(x.level and x.words and not x.doubtful for x in self.pieces):
            self.pieces = [x for x in self.pieces if not x.doubtful]

    def best(self) -> int:
        """The level of the main text, whether or not the template has all of it."""
        return max((x.level for x in self.pieces if x.words), default=0)

    def text(self) -> str:
        best = self.best()
        kept = (x for x in self.pieces if x.kept and x.level == best)
        blocks = (" ".join("".join(x.text for x in block).split()) for _, block in groupby(kept, lambda x: x.block))
        return "\n".join(block for block in blocks if block)

    def shares(self) -> tuple[int, dict[int, int]]:
        """Characters of the main text, and those that each subtree adds to the ones inside it, if any."""
        best, shares = self.best(), {}
        for x in self.subtrees:
            if x.chars and x.level == best:
                shares[x.key] = shares.get(x.key, 0) + x.chars
        return sum(len(x.words) for x in self.pieces if x.level == best), shares


def _read(page: str | None, template: set[int] = frozenset()) -> _Page:
    reader = _Page(template)
    reader.read(page or "")
    return reader


def main_text(page: str | None, template: set[int] = frozenset()) -> str:
    """A page's main text without the subtrees whose hashes are in ``template``."""
    return _read(page, template).text()


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [_read(page.as_py()) for page in batch.column("html")]
        shares = [page.shares() for page in pages]
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "host": batch.column("host"),
                "content": pa.array([xxhash.xxh3_64_intdigest(page.text()) - (1 << 63) for page in pages], pa.int64()),
                "size": pa.array([size for size, _ in shares], pa.int64()),
                "keys": pa.array([list(x.items()) for _, x in shares], pa.map_(pa.int64(), pa.int64())),
            }
        )


def extract_text(pages: DataFrame, url: str = "url", markup: str = "html", recurring: int = RECURRING) -> DataFrame:
    """The main text of each page: all columns but the markup, then ``text`` and ``n_chars``.

    The text is that of the article (else of the main element, else of all that
    is left): character references decoded, white space inside a block turned
    into one blank, blocks joined by line ends. A subtree, inside the article too,
    is deleted if it stands on enough pages of a host: ``recurring`` at least, and
    the square root of the host's number of pages; inside an article more than half
    of them, and on no other host. Pages with the same main text
    count once, and pages that have less than half of it for themselves not at all,
    since those are copies. A subtree that holds an article or main element stays.
    One whose tag, role or class names a menu, footer, advert or the like goes.
    Null and empty pages have an empty text; pages without a host share one.
    Columns named text and n_chars are replaced.
    """
    kept = [c for c in pages.columns if c not in (markup, "text", "n_chars")]
    row = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.struct(F.lit(0))
    source = pages.select(row.alias("row"), host_of(F.col(url)).alias("host"), F.col(markup).alias("html"))
    source = source.withColumn("id", F.xxhash64("host", "html"))
    read_pages = source.select("id", "host", "html").mapInArrow(_subtrees, "id long, host string, content long, size long, keys map<long, long>")
    read_pages = read_pages.dropDuplicates(["id"]).checkpoint()
    hosts = read_pages.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    places = read_pages.select("id", "host", "content", "size", F.explode("keys").alias("key", "chars"))
    frequent = places.groupBy("host", "key").count().where(F.col("count") >= recurring).select("host", "key")
    shared = places.join(frequent, ["host", "key"]).checkpoint()
    own = shared.groupBy("id").agg(F.sum("chars").alias("shared"), F.first("size").alias("size")).where("2 * shared <= size").select("id")
    counted = shared.join(own, "id").groupBy("host", "key").agg(F.count_distinct("content").alias("count"))
    inside = F.col("key").bitwiseAND(F.lit(1).cast("long")) == 1
    spread = places.where(inside).groupBy("key").agg((F.min("host") < F.max("host")).alias("elsewhere")).where("elsewhere")
    enough = (F.col("count") >= recurring) & F.when(inside, 2 * F.col("count") > F.col("pages")).otherwise(F.col("count") >= F.sqrt("pages"))
    template = counted.join(hosts, "host").where(enough).join(spread, "key", "left_anti").select("host", "key")
    drops = materialize(shared.join(template, ["host", "key"]).groupBy("id").agg(F.collect_set("key").alias("drops")), "page-drops")

    # Few pages lose anything. Only they, and the few that share a bit with one, are sent to a join.
    spot = F.pmod("id", F.lit(_SPOTS))
    marked = drops.select((spot + 1).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part"))
    marks = np.zeros(_SPOTS // 8, np.uint8)
    for row in marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).toLocalIterator():
        marks[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    shared_marks = pages.sparkSession.sparkContext.broadcast(marks)

    def is_marked(spots: pa.Array) -> pa.Array:
        at = spots.to_numpy(zero_copy_only=False)
        return pa.array((shared_marks.value[at >> 3] >> (at & 7) & 1).astype(bool))

    def texts(markups: pa.Array, drops: pa.Array) -> pa.Array:
        return pa.array([main_text(m.as_py(), set(d.as_py() or ())) for m, d in zip(markups, drops, strict=True)], pa.string())

    read = F.arrow_udf(texts, "string").asNondeterministic()
    source = source.withColumn("marked", F.arrow_udf(is_marked, "boolean")(spot))
    cut = source.where("marked").join(drops, "id", "left").select("row", read("html", "drops").alias("text"))
    done = source.where("NOT marked").select("row", read("html", F.lit(None).cast("array<long>")).alias("text")).unionByName(cut)
    return done.select(*(F.col(f"row.`{c}`") for c in kept), "text", F.length("text").cast("long").alias("n_chars"))
