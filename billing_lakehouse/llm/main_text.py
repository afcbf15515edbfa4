"""Extract the main text of web pages, without the template of their site.

A first pass hashes the blocks of every page, inside its article too. Spark
counts on how many different pages of a host each one occurs and whether it
keeps its place there, and a second pass deletes those that do, together with
elements that are no main text by their kind: navigation, headers, footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments. Copies
of a page count once, and a passage that articles quote in different places
stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .url_filter import url_host

#: A block on at least so many different pages of a host is template if it keeps its place on half of them.
RECURRING_PAGES = 5

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>)""",
                  re.S)
_KIND = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)", re.I)
_OPEN_TAG_AT_END = re.compile(r"<[a-zA-Z/!][^<]*\Z")
#: Elements whose content is text of another kind, up to their end tag.
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements that are only parts of a block, such as a table's cells; they stay or go with it.
_PARTS = frozenset("html body article main li dt dd tr td th thead tbody tfoot caption h1 h2 h3 h4 h5 h6".split())
#: Plain paragraphs. Inside an article they are its text, however often the site repeats them.
_PROSE = frozenset("p blockquote pre".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset("article main".split())
#: Elements that are no main text, by tag and, unless they wrap an article, by a class, id or role.
_OTHER = frozenset("nav header footer aside form button select dialog menu head".split()) | _RAW
_OTHER_NAMES = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter notice "
    "popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget").split())
#: Elements inside a line; any other ends the block before it.
_INLINE = frozenset((
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr").split())
#: A start tag that ends an open element of these kinds, within the nearest of the others.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
           "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class _Block(NamedTuple):
    """A piece of a page that may be template: ``parts[start:end]``."""

    tree: int
    #: Blocks before and after it in the same element.
    before: int
    after: int
    start: int
    end: int


class _Element:
    __slots__ = ("tag", "other", "named", "article", "wraps_article", "text_from", "blocks_from", "hash", "own_text",
                 "filled", "children")

    def __init__(self, tag: str, other: bool, named: bool, article: bool, text_from: int, blocks_from: int):
        self.tag, self.other, self.named, self.article = tag, other, named, article
        self.text_from, self.blocks_from = text_from, blocks_from
        self.wraps_article = tag in _ARTICLE
        self.own_text = self.filled = False
        self.children: list[tuple[str, int, int, int]] = []
        self.hash = xxhash.xxh64("" if tag in _INLINE else tag)


def _is_named_other(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("body", "html") or tag in _ARTICLE:
        return False
    names = " ".join(a or b or c for a, b, c in _KIND.findall(attributes)).lower()
    return not _OTHER_NAMES.isdisjoint(names.split())


def _is_other(tag: str, attributes: str) -> bool:
    return tag in _OTHER or bool(attributes and tag not in ("body", "html") and tag not in _ARTICLE
                                 and _HIDDEN.search(attributes))


def _read(page: str) -> tuple[list[str], list[_Block]]:
    """The text parts of the page's articles, or of the whole page if it has none, and its blocks.

    A part of one line feed ends a line. Parts outside the articles are empty.
    A block that holds all of the text is left out.
    """
    parts: list[tuple[str, bool]] = []
    blocks: list[_Block] = []
    stack = [_Element("html", False, False, False, 0, 0)]

    def text(raw: str) -> None:
        if not raw:
            return
        stack[-1].hash.update(raw)
        if not raw.isspace():
            stack[-1].own_text = stack[-1].filled = True
        if not stack[-1].other:
            parts.append((html.unescape(raw).replace("\n", " "), stack[-1].article))

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            # An article inside another is a comment on it, so there the name still counts.
            dropped = element.named and not (element.wraps_article and all(e.tag != "article" for e in stack))
            if dropped:
                del parts[element.text_from:], blocks[element.blocks_from:]
            else:
                # A link is a block only where it is not part of a sentence.
                own = [c for c in element.children if c[0] != "a" or not element.own_text]
                blocks.extend(_Block(tree, i, len(own) - 1 - i, start, stop)
                              for i, (_, tree, start, stop) in enumerate(own))
            if stack:
                up = stack[-1]
                up.hash.update(element.hash.digest())
                up.wraps_article |= element.wraps_article
                if element.filled and not element.other and not dropped:
                    up.filled = True
                    prose = element.article and element.tag in _PROSE
                    if not prose and not element.wraps_article and element.tag not in _PARTS and (
                            element.tag == "a" or element.tag not in _INLINE):
                        up.children.append((element.tag, element.hash.intdigest() - (1 << 63), element.text_from,
                                            len(parts)))
            if element.tag not in _INLINE:
                parts.append(("\n", element.article))

    at, end = 0, len(page)
    while at < end:
        tag = _TAG.search(page, at)
        if tag is None:
            text(_OPEN_TAG_AT_END.sub("", page[at:]))
            break
        text(page[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == name:
                    close(depth)
                    break
                if stack[depth].article != stack[depth - 1].article:
                    break  # a stray end tag does not end the article
            continue
        if name in _CLOSES:
            ends, within = _CLOSES[name]
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in within:
                    break
                if stack[depth].tag in ends:
                    close(depth)
                    break
        if name not in _INLINE:
            parts.append(("\n", stack[-1].article))
        if name in _VOID:
            continue
        if name in _RAW:
            stop = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = stop.end() if stop else end
            continue
        up = stack[-1]
        stack.append(_Element(name, up.other or _is_other(name, tag[3]), _is_named_other(name, tag[3]),
                              up.article or name in _ARTICLE, len(parts), len(blocks)))
    close(0)
    if any(inside and text.strip() for text, inside in parts):
        texts = [text if inside else "" for text, inside in parts]
    else:
        texts = [text for text, _ in parts]
    filled = [i for i, text in enumerate(texts) if text.strip()]
    return texts, [b for b in blocks if filled and not (b.start <= filled[0] and filled[-1] < b.end)]


def _joined(parts: list[str]) -> str:
    lines = "".join(parts).split("\n")
    return " ".join(" ".join(line.split()) for line in lines if not line.isspace() and line)


def page_blocks(page: str) -> tuple[int, dict[int, tuple[int, int]]]:
    """A hash of the page's text, and ``(blocks before, blocks after)`` of each block by its hash."""
    parts, blocks = _read(page)
    places: dict[int, tuple[int, int]] = {}
    for block in blocks:
        places.setdefault(block.tree, (block.before, block.after))
    return xxhash.xxh64(_joined(parts)).intdigest() - (1 << 63), places


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The text of the page's articles, or of the whole page if it has none, without ``template``."""
    parts, blocks = _read(page)
    for block in blocks:
        if block.tree in template:
            parts[block.start:block.end] = [""] * (block.end - block.start)
    return _joined(parts)


def site_templates(pages: DataFrame) -> DataFrame:
    """``(page_id, template)``: the template blocks that each page holds."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(p or "") for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), pa.array([text for text, _ in found], pa.int64()),
                 pa.array([sorted(places) for _, places in found], pa.list_(pa.int64())),
                 pa.array([[places[t][0] for t in sorted(places)] for _, places in found], pa.list_(pa.int32())),
                 pa.array([[places[t][1] for t in sorted(places)] for _, places in found], pa.list_(pa.int32()))],
                ["page_id", "host", "content", "tree", "before", "after"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(F.col("url")).alias("host"), "html")
    held = stored(rows.mapInArrow(read, "page_id long, host string, content long, tree array<long>, "
                                        "before array<int>, after array<int>"))
    # Copies of a page count once.
    different = (held.where(F.size("tree") > 0).groupBy("host", "content")
                 .agg(F.min(F.struct("tree", "before", "after")).alias("page"))
                 .select("host", F.inline(F.arrays_zip("page.tree", "page.before", "page.after"))
                         .alias("tree", "before", "after")))
    different = stored(different)
    recurring = stored(different.groupBy("host", "tree").agg(F.count("*").alias("n"))
                       .where(F.col("n") >= RECURRING_PAGES))
    # Places from the start count from 0 up, those from the end from -1 down.
    fixed = (different.join(recurring, ["host", "tree"])
             .select("host", "tree", "n", F.explode(F.array("before", -1 - F.col("after"))).alias("place"))
             .groupBy("host", "tree", "n", "place").agg(F.count("*").alias("here"))
             .where((F.col("here") >= RECURRING_PAGES) & (2 * F.col("here") >= F.col("n")))
             .select("host", "tree").distinct())
    return (held.select("page_id", "host", F.explode("tree").alias("tree")).join(stored(fixed), ["host", "tree"])
            .groupBy("page_id").agg(F.collect_set("tree").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one. A null or empty page has an empty text.
    Repeated rows give repeated results; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "", frozenset(t or ())) for p, t in zip(
                batch.column("html").to_pylist(), batch.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .join(site_templates(pages), "page_id", "left")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
