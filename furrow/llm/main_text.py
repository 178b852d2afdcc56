"""The main text of web pages, by two passes over a page's blocks.

A page is cut into blocks at block-level tags.  Blocks inside menus, headers, footers,
sidebars, notices, adverts, forms and comment sections are dropped by their markup, and
so is all that stands outside the page's article, if it marks one.  The first pass
decides blocks that are clear: many links make boilerplate, and enough text with the
stop-word density of running prose is content.  In the second pass, the ambiguous rest
(headings, short lines, text in unknown languages) inherits from the nearest decided
blocks on either side.

Defined results for odd rows: a null, empty or text-free page has an empty text; tags
that are never closed end with the page; repeated rows each have a result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm import flat
from furrow.llm.store import free_name

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he in is it its not of on or that the this to was were which with
    au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que qui sa se son sur un une
    als auch auf aus bei das dass dem den der die ein eine einer er es für hat ich im ist mit nicht sich sie sind und von war wie wird zu
    al como con del el ella entre era esta las lo los más no para pero por su sus y ya
    """.split()
)
#: Elements whose content is never part of an article.
_DROPPED = frozenset("nav footer aside form menu dialog noscript template select button iframe svg canvas object head".split())
#: Elements whose text is no page text at all; it may contain anything up to the end tag.
_RAW = r"script|style|textarea|title|noembed|xmp"
_CONTAINERS = _DROPPED | frozenset("html body main article section header div ul ol dl table details figure fieldset blockquote".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr br address figcaption summary legend option".split())
#: Blocks in which links are entries of a list.
_LISTED = frozenset("li dt dd td th ul ol dl table".split())
#: Words of class, id and role attributes that mark boilerplate.
_MARKED = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation
    breadcrumb breadcrumbs comment comments disqus cookie cookies consent notice alert popup modal overlay newsletter subscribe
    signup login share sharing social related recommended footer masthead toolbar pagination pager widget
    """.split()
)
#: Words that may stand beside any of those in a name such as ``top-menu``.
_BESIDE = frozenset("top bottom site page global main bar box block list links area section wrapper container inner slot unit".split())
#: Marking words that say it wherever they end a name, as in ``user-comments`` ...
_ENDING = _MARKED - frozenset("alert notice share social promotion consent login signup subscribe overlay".split())
#: ... and those that say it at its start, as in ``related-posts``.
_STARTING = frozenset("related recommended sponsored comment comments cookie newsletter".split())
#: A name that starts so tells what the element has or is about, as in ``has-sidebar``.
_ABOUT = frozenset("has with without no is category tag type format status".split())
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*))>|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]{2,}")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Limits:
    max_link_density: float = 0.5
    #: Content needs this many characters and this share of stop words to be clear.
    min_chars: int = 70
    min_stop_density: float = 0.15


@dataclass
class Block:
    text: str
    linked: int
    article: bool
    listed: bool = False


def blocks(html: str) -> list[Block]:
    """The text blocks outside boilerplate elements, in page order."""
    out: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # open containers: tag, dropped, in an article
    dropped = article = link = once = listed = seen = False
    linked = at = 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            out.append(Block(text, linked, article, listed))
        parts, linked = [], 0

    for tag in _TAG.finditer(html):
        if tag.start() > at and not dropped and not once:
            parts.append(html[at : tag.start()])
            linked += link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link = not tag[2] and "href" in tag[4].lower()
        if name not in _BLOCKS:
            continue
        close()
        once = False
        listed = not tag[2] and name in _LISTED
        if name not in _CONTAINERS:
            once = not tag[2] and bool(tag[4]) and _is_marked(name, tag[4])
        elif not tag[2]:
            stack.append((name, dropped, article))
            marked = name not in ("html", "body", "main") and bool(tag[4]) and _is_marked(name, tag[4])
            # The first article is the page's own, whatever its names say; a later one can be a comment.
            dropped = dropped or name in _DROPPED or (name == "header" and not article) or (marked and (name != "article" or seen))
            article = article or name in ("article", "main")
            seen = seen or name == "article"
        elif any(name == open_name for open_name, _, _ in stack):
            while stack:
                open_name, dropped, article = stack.pop()
                if open_name == name:
                    break
    if not dropped and not once:
        parts.append(html[at:])
    close()
    return out


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a whole class, id or role names boilerplate; the id of a heading or paragraph is an anchor."""
    for kind, a, b, c in _ATTRIBUTE.findall(attributes):
        if kind.lower() == "id" and tag not in _CONTAINERS:
            continue
        for name in (a or b or c).lower().split():
            parts = _NAME_PART.findall(name)
            if not parts or parts[0] in _ABOUT:
                continue
            if parts[-1] in _ENDING or parts[0] in _STARTING or (_MARKED.intersection(parts) and _MARKED | _BESIDE >= set(parts)):
                return True
    return False


def is_link(block: Block, limits: Limits) -> bool:
    return block.linked > limits.max_link_density * len(block.text)


def decide(block: Block, limits: Limits, among_links: bool = False) -> bool | None:
    """First pass: content, boilerplate, or None for an ambiguous block.

    Links are boilerplate, but for a single paragraph of an article that is one.
    """
    if is_link(block, limits):
        return None if block.article and not block.listed and not among_links else False
    if len(block.text) < limits.min_chars:
        return None
    found = _WORD.findall(block.text.lower())
    stops = sum(map(STOP_WORDS.__contains__, found))
    return True if found and stops >= limits.min_stop_density * len(found) else None


def main_text(html: str | None, limits: Limits = Limits()) -> str:
    found = blocks(html or "")
    if any(b.article for b in found):
        found = [b for b in found if b.article]
    links = [False, *(is_link(b, limits) for b in found), False]
    first = [decide(b, limits, before or after) for b, before, after in zip(found, links, links[2:])]
    # Second pass: the nearest decided block before and after each block.
    before, after, last = [], [], None
    for label in first:
        last = label if label is not None else last
        before.append(last)
    last = None
    for label in reversed(first):
        last = label if label is not None else last
        after.append(last)
    keep = [x if x is not None else a or b or a is b is None for x, a, b in zip(first, before, reversed(after))]
    return " ".join(b.text for b, k in zip(found, keep) if k)


def with_main_text(pages: DataFrame, html: str = "html", limits: Limits = Limits()) -> tuple[DataFrame, str]:
    """``pages`` with the column ``html`` replaced by the main text, and that column's name."""
    name = free_name(pages.drop(html), "text")
    fields = [f for f in pages.schema.fields if f.name != html]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(x, limits) for x in batch.column(html).to_pylist()], pa.string())
        rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != html]
        return pa.RecordBatch.from_arrays([*(c for _, c in rest), texts], [*(n for n, _ in rest), name])

    return flat.map_slices(pages, html, run, T.StructType([*fields, T.StructField(name, T.StringType())])), name


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``, and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found, name = with_main_text(pages)
    return found.select("page_id", "url", F.col(name).alias("text"), F.length(name).cast("long").alias("n_chars"))
