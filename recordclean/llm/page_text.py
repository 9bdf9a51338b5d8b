"""Main text of web pages, with wrappers induced from the pages of a host.

All pages of a host are aligned from the root down: nodes match if the elements around them
do. Spark adds up on how many different pages each text stands at each place. Text that stands
unchanged on most pages which have its place belongs to the host's template; slots that vary are
content. Extraction then walks each page once: it drops the template's text, and whatever
elements or class names declare to be no part of the article. If a page marks its article,
only that counts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.llm.text_arrays import slices
from recordclean.sources.io import stage

#: A template's text stands on so many different pages at least, and on this share of those that have its place.
LEAST_PAGES = 3
SHARE = 0.75

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title|select)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLANKS = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")
#: Elements that run on within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class names, ids and roles, that hold no article text.
_ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog head".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsored subscribe toolbar widget".split()
)
#: A start tag of the key ends an open element of the value.
_ENDS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_ENDS |= {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}


#: Elements that hold the article whatever their class says, headings, and prefixes of class names that tell a page's layout.
_CONTENT_TAGS = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT = ("no-", "has-", "with-", "without-")


def _named_aside(tag: str, names: str, inside: bool) -> bool:
    """Whether class names, ids and roles declare an element to be no part of the article.

    In an article and for headings only whole names count, and ``header`` doesn't, since an
    article may have one; elsewhere a word within a name is enough.
    """
    if tag in _CONTENT_TAGS:
        return False
    whole = names.split()
    if inside or tag in _HEADINGS:
        return not (_ASIDE_WORDS - {"header"}).isdisjoint(whole)
    return any(not _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", name)) for name in whole if not name.startswith(_LAYOUT))


@dataclass
class Node:
    """An element, or a block of text when it has ``text``."""

    label: str
    text: str | None = None
    aside: bool = False
    article: bool = False
    heading: bool = False
    children: list[Node] = field(default_factory=list)


def parse(page: str) -> Node:
    """The page's elements and text blocks; unclosed and stray tags are tolerated."""
    root = Node("")
    stack, parts, at = [("", root)], [], 0

    def flush() -> None:
        text = _BLANKS.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            top = stack[-1][1]
            top.children.append(Node("#text", text, top.aside, top.article, stack[-1][0] in _HEADINGS))

    for m in _TOKEN.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        flush()
        if m["close"]:
            if any(t == tag for t, _ in stack[1:]):
                while stack.pop()[0] != tag:
                    pass
            continue
        while stack[-1][0] in _ENDS.get(tag, ()):
            stack.pop()
        names = " ".join(filter(None, (x for found in _CLASS.findall(m["rest"]) for x in found))).lower()
        top = stack[-1][1]
        inside = top.article or tag in ("article", "main")
        # An article may have a header of its own, with its title.
        aside = top.aside or (tag in _ASIDE_TAGS and not (tag == "header" and inside)) or _named_aside(tag, names, inside)
        # Numbers in names, and any names of the whole page, often differ from page to page.
        node = Node(tag if tag in ("html", "body") else f"{tag}.{_DIGITS.sub('', names)}", None, aside, inside)
        top.children.append(node)
        if tag not in _VOID:
            stack.append((tag, node))
    parts.append(page[at:])
    flush()
    return root


def blocks(node: Node) -> Iterator[tuple[int, Node]]:
    """Text blocks in page order, each with its place: a number for the labels of the elements around it."""
    stack = [(node, 0)]
    while stack:
        at, place = stack.pop()
        if at.text is not None:
            yield place, at
        place = (place * 0x9E3779B1 + zlib.crc32(at.label.encode()) + 1) & 0x7FFFFFFFFFFFFFFF
        stack.extend((child, place) for child in reversed(at.children))


def _number(text: str, place: int = 0) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8, salt=place.to_bytes(8)).digest(), signed=True)


def placed_texts(page: str) -> tuple[int, set[tuple[int, int]]]:
    """A number that tells the page from others, and the place and number of each text that may be content.

    Copies of a page, also with small changes, should count as one page, or else their article
    would pass for a template. So headings and the longest text stand for the page.
    """
    found = [(place, b) for place, b in blocks(parse(page)) if not b.aside]
    name = [b.text for _, b in found if b.heading] + [max((b.text for _, b in found), key=len, default="")]
    return _number("\n".join(name)), {(place, _number(b.text, place)) for place, b in found}


def induce_template(pages: list[str]) -> list[int]:
    """The template of a few pages at hand, by the rule that :func:`host_templates` applies to whole tables."""
    texts = {(name, place, text) for name, found in map(placed_texts, pages) for place, text in found}
    having = Counter(place for _, place in {(name, place) for name, place, _ in texts})
    return [text for (place, text), n in Counter((place, text) for _, place, text in texts).items() if n >= max(LEAST_PAGES, SHARE * having[place])]


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks in page order, one per line.

    A marked article that consists of template text only is kept.
    """
    found = [(place, b) for place, b in blocks(parse(page)) if not b.aside]
    marked = [(place, b) for place, b in found if b.article]
    own = [b.text for place, b in marked or found if not template or _number(b.text, place) not in template]
    return "\n".join(own or [b.text for _, b in marked])


def host_templates(rows: DataFrame) -> DataFrame:
    """``host`` and ``template``, the numbers of its template's texts, from all pages in ``host, html``."""

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [(host, name, *text) for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()) for name, texts in [placed_texts(page)] for text in texts]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("place", pa.int64()), ("text", pa.int64())])
    texts = rows.filter("html <> ''").select("host", "html").mapInArrow(texts_of, "host string, page long, place long, text long")
    texts = stage(texts.distinct(), "placed-texts")
    having = texts.select("host", "place", "page").distinct().groupBy("host", "place").agg(F.count(F.lit(1)).alias("pages"))
    common = texts.groupBy("host", "place", "text").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_PAGES)
    # No more texts than a page has room for, since each stands on most pages.
    return common.join(having, ["host", "place"]).filter(F.col("n") >= SHARE * F.col("pages")).groupBy("host").agg(F.collect_set("text").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty ``html`` gives an empty text. Pages whose ``url`` is null or names no host
    share one wrapper. Rows are returned once each, also if a ``page_id`` is null or repeats.
    Only these three columns are read.
    """
    host = F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]+)", 1), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    templates = stage(host_templates(rows), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page or "", frozenset(template or ())) for page, template in zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    page_id = rows.schema["page_id"].dataType.simpleString()
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, f"page_id {page_id}, url string, text string, n_chars long")
