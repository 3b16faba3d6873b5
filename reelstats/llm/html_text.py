"""Main text of web pages, without the parts that a site repeats on its pages.

Each page is read once into its text blocks. For every block, the hashes of the element
subtrees around it are kept. Spark counts each subtree per host, over pages with different
text, and blocks inside subtrees that recur are deleted. Elements that HTML or
their class names declare as menus, adverts or the like are left out at once, as a site
with few pages repeats too little. Where a page marks its article, only that counts.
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

from reelstats.llm.frames import saved

#: A subtree belongs to a host's template from so many pages, however many the host has.
TEMPLATE_PAGES = 5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements whose content is no text of the page.
HIDDEN = set("""applet audio button canvas datalist dialog embed form head iframe input math menu nav
    noscript object option script select style svg template textarea title video""".split())
#: Site furniture, unless it stands in an article.
FURNITURE = {"header", "footer", "aside"}
ARTICLE = {"article", "main"}
#: Blocks of running text: inside an article they are content however often they recur.
RUNNING_TEXT = set("""article blockquote body dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 html li
    main ol p pre summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that are only removed together with what is around them: headings such as "Conclusion" recur.
SINGLE = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
#: What an opening tag closes, if still open in the same container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("article aside body button div footer header html main nav section table ul ol td th".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Classes, ids and roles of site furniture, alone or with a word that says where it stands.
_FURNITURE_NAME = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article)[_-])?"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|header|hidden|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promotion|"
    r"related|replies|respond|share|sharing|sidebar|social|sponsored|sponsors?|subscribe|widget)"
    r"(?:[_-](?:ads?|area|banner|bar|block|box|buttons?|container|content|footer|form|inner|left|links?|list|menu|"
    r"notice|posts|right|section|slot|top|unit|widget|wrapper|\d+))*", re.I)


class Block(NamedTuple):
    """A block's text, the hashes of removable subtrees around it, and the number of the article
    that holds it: 0 without one, below 0 in the page's `main` element."""

    text: str
    within: list[int]
    article: int


class _Element:
    """``hidden`` elements never have text, ``skipped`` ones only within the article."""

    __slots__ = ("tag", "first", "skipped", "hidden", "article", "names")

    def __init__(self, tag: str, first: int, skipped: bool, hidden: bool, article: int, names: str):
        self.tag, self.first, self.skipped, self.hidden = tag, first, skipped, hidden
        self.article, self.names = article, names


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order. Unclosed elements end where HTML lets them end."""
    texts: list[str] = []
    inside: list[int] = []
    around: list[list[int]] = []
    parts: list[str] = []
    stack: list[_Element] = [_Element("", 0, False, False, 0, "")]
    articles = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            texts.append(text)
            inside.append(stack[-1].article)
            around.append([])

    def close(count: int) -> None:
        """End the elements from ``count`` on; a subtree's hash covers its tags and texts."""
        while len(stack) > count:
            element = stack[-1]
            if element.tag not in INLINE:
                flush()
                if not element.skipped and element.tag not in (RUNNING_TEXT if element.article else SINGLE) \
                        and element.tag not in ("html", "body") and element.first < len(texts):
                    key = "\0".join([element.tag, element.names, *texts[element.first:]])
                    number = xxhash.xxh3_64_intdigest(key.encode("utf-8", "replace")) - (1 << 63)
                    for hashes in around[element.first:]:
                        hashes.append(number)
            stack.pop()

    at = 0
    page = page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at and not stack[-1].skipped:
            parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    close(k)
                    break
            continue
        if tag in INLINE and tag in VOID:
            parts.append(" ")
            continue
        if tag not in INLINE:
            closed = CLOSES.get(tag, {"p"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in closed:
                    close(k)
                    break
                if stack[k].tag in CONTAINERS:
                    break
            flush()
        if tag in VOID or token[4].endswith("/") and tag not in CONTAINERS:
            continue
        above = stack[-1]
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(token[4])) if token[4] else ""
        article, skipped = above.article, above.skipped
        hidden = above.hidden or tag in HIDDEN or tag in FURNITURE and (tag == "aside" or not article)
        if tag in ARTICLE:
            # Whatever the boxes around the first article are called, it's no furniture.
            skipped = skipped and articles > 0
            if not article:
                articles += 1
                article = -articles if tag == "main" else articles
        elif tag not in ("html", "body"):
            skipped = skipped or any(map(_FURNITURE_NAME.fullmatch, names.split()))
        stack.append(_Element(tag, len(texts), skipped or hidden, hidden, article, names))
    if not stack[-1].skipped:
        parts.append(page[at:])
    close(1)
    flush()
    return [Block(*b) for b in zip(texts, around, inside)]


def article_blocks(page: str | None) -> list[Block]:
    """The blocks of a page's `main` element, else of its longest article, else all."""
    blocks = page_blocks(page)
    sizes: dict[int, int] = {}
    for block in blocks:
        if block.article:
            sizes[block.article] = sizes.get(block.article, 0) + len(block.text)
    if not sizes:
        return blocks
    chosen = max(sizes, key=lambda article: (article < 0, sizes[article]))
    return [b for b in blocks if b.article == chosen]


_BLOCKS = "blocks array<struct<text: string, within: array<long>>>, content long"


def _with_blocks(pages: DataFrame, page_id: str, url: str, page: str) -> DataFrame:
    """`page_id`, `url`, `host`, the `blocks` that may be main text, and `content`, a hash of
    all their texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, content = [], []
            for value in batch.column(3):
                found = article_blocks(value.as_py())
                blocks.append([{"text": b.text, "within": b.within} for b in found])
                whole = "\0".join(b.text for b in found)
                content.append(xxhash.xxh3_64_intdigest(whole.encode("utf-8", "replace")) - (1 << 63))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(blocks, pa.list_(pa.struct(
                    [("text", pa.string()), ("within", pa.list_(pa.int64()))]))), pa.array(content)],
                ["page_id", "url", "host", "blocks", "content"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^:]*://([^/?#]*)", 1))
    return (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"),
                         F.col(page).alias("html"))
            .mapInArrow(read, f"page_id {pages.schema[page_id].dataType.simpleString()}, url string, "
                              f"host string, {_BLOCKS}"))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                 page: str = "html") -> DataFrame:
    """Return `page_id`, `url` and `text`, a page's main text, for each row of ``pages``.

    Blocks are joined by newlines, with white space inside them turned into single spaces
    and character references decoded. A NULL or empty page has an empty text. Pages without
    a URL count as one host.
    """
    read = saved(_with_blocks(pages, page_id, url, page).withColumn("row", F.monotonically_increasing_id()),
                 "page-blocks")
    template = (read.select("host", "content", F.explode(F.flatten("blocks.within")).alias("subtree")).distinct()
                .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
                .select("host", "subtree"))
    removed = saved(
        read.select("host", "row", F.posexplode("blocks.within").alias("at", "within"))
        .select("host", "row", "at", F.explode("within").alias("subtree")).join(template, ["host", "subtree"])
        .groupBy("row").agg(F.collect_set("at").alias("removed")), "template-blocks")
    kept = F.filter("blocks", lambda b, at: F.col("removed").isNull() | ~F.array_contains("removed", at))
    return (read.join(removed, "row", "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text")))
