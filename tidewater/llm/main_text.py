"""Main text of web pages: the best-scoring contiguous part of a page.

A page is a sequence of words and tags. Each word adds to the score and each tag takes
from it, the more so the more typical the tag is of what surrounds an article. One scan
finds the part with the highest sum. How typical a tag is comes from pages that mark
their article themselves. Elements that are no article text by their kind or name, such
as menus, forms and adverts, are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import tables, utf8

#: Comments and elements without text, up to their end or that of the page, or the start of any other tag.
_START = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(?=/?[a-z]|[!?])",
    re.S | re.I,
)
_NAME = re.compile(r"(/?)([^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+(?=>)")
_NAMES = re.compile(r"(?<![^\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that never hold article text.
LEFT_OUT = {"head", "title", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Parts of an element's class, id or role that say the same, if the whole name has no parts but these and those below.
NOISE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Parts that say where an element stands or how it looks.
PLACES = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "left", "links", "list", "main",
    "panel", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "top", "unit", "wrap", "wrapper",
}
#: Parts that name the article. With one of LAYOUT they name a part of it or what holds it, such as page-header.
TEXTS = {"article", "content", "entry", "page", "post", "story"}
LAYOUT = {"banner", "header", "sidebar"}
#: Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
} | LEFT_OUT
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY_BLOCK = {"p", "li", "dt", "dd"}
ARTICLE = {"article", "main"}
#: Stands for all tags whose weight is not learned one by one.
OTHER = "other"
MOST_TAGS = 1000

#: The least and the most that a tag takes from the score; a word adds 1.
LEAST, MOST = 0.01, 5.0


class Tag(NamedTuple):
    """A tag, or with an empty name something that is no text, and where it stands in the page."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


def _tags(html: str) -> list[Tag]:
    """All tags of a page, in time that grows with its length however broken it is.

    A tag that the page never ends is text. Where quotes are left open up to the end of
    the page, the tags from there on end at the next ">".
    """
    out, at, last, quoted = [], 0, html.rfind(">"), True
    while found := _START.search(html, at):
        start, at = found.span()
        if at > start + 1:
            out.append(Tag(start, at, False, "", ""))
        elif at <= last and html[at] in "!?":
            at = html.find(">", at) + 1
            out.append(Tag(start, at, False, "", ""))
        elif at <= last:
            name = _NAME.match(html, at)
            rest = _ATTRIBUTES.match(html, name.end()) if quoted else None
            quoted = rest is not None
            end = rest.end() if rest else html.find(">", name.end())
            at = end + 1
            out.append(Tag(start, at, bool(name[1]), name[2].lower(), html[name.end() : end]))
    return out


@lru_cache(4096)
def _is_noise(name: str) -> bool:
    parts = {part for part in name.replace("_", "-").split("-") if part and not part.isdigit()}
    return not parts.isdisjoint(NOISE) and parts <= NOISE | PLACES | TEXTS and (parts.isdisjoint(TEXTS) or parts.isdisjoint(LAYOUT))


def _named_out(name: str, attributes: str) -> bool:
    """Whether a class, id or role says so. Ids of headings and sections are made from their titles and say nothing."""
    if "=" not in attributes or name in _HEADINGS:
        return False
    return any(
        _is_noise(value)
        for kind, a, b, c in _NAMES.findall(attributes) if not (kind.lower() == "id" and name == "section")
        for value in (a or b or c).lower().split()
    )


def _article_holders(tokens: list[Tag]) -> set[int]:
    """Which tokens open an element around the page's main element or, without one, around its longest article."""
    opened: dict[str, list[int]] = {}
    ends: dict[int, int] = {}
    for i, token in enumerate(tokens):
        if token.name and not token.closing:
            opened.setdefault(token.name, []).append(i)
        elif token.name and opened.get(token.name):
            ends[opened[token.name].pop()] = i
    starts = {"main": [], "article": []}
    for i in [*ends, *(i for left in opened.values() for i in left)]:
        if (name := tokens[i].name) in starts:
            starts[name].append(i)
    size = lambda i: tokens[ends.get(i, len(tokens) - 1)].start - tokens[i].end
    at = max(starts["main"] or starts["article"], key=size, default=-1)
    return {i for left in opened.values() for i in left if i < at} | {i for i, end in ends.items() if i < at < end}


def parts(html: str) -> Iterator[tuple[str, str, bool]]:
    """Tags as ("tag", name, inside the article) and texts as ("text", text, inside).

    What stands in elements that are left out is skipped; their own tags are not. An
    element around the page's article is never left out.
    """
    at, skipped, depth, article = 0, "", 0, 0
    tokens = _tags(html)
    holders = None
    for i, token in enumerate(tokens):
        if not skipped and token.start > at:
            yield "text", html[at : token.start], article > 0
        at, name, closing = token.end, token.name, token.closing
        if not name:
            continue
        if skipped in _CLOSED_BY_BLOCK and name in BLOCKS:
            skipped = ""
            if closing:
                continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            continue
        if name in ARTICLE:
            article = max(0, article + (-1 if closing else 1))
        yield "tag", name, article > 0
        if closing or name in _EMPTY or name in ARTICLE | {"html", "body"}:
            continue
        if name in LEFT_OUT or name == "header" and not article or _named_out(name, token.attributes):
            holders = _article_holders(tokens) if holders is None else holders
            if i not in holders or name in _CLOSED_BY_BLOCK:
                skipped, depth = name, 1
    if not skipped and at < len(html):
        yield "text", html[at:], article > 0


def extract(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best-scoring part, one line for each block; empty if no part scores."""
    blocks, scores, pending, penalty = [], [], [], 0.0
    rest = weights.get(OTHER, LEAST)

    def close() -> None:
        nonlocal pending, penalty
        text = " ".join(unescape("".join(pending)).split())
        if text:
            blocks.append(text)
            scores.append((penalty, text.count(" ") + 1))
            penalty = 0.0
        pending = []

    for kind, value, _ in parts(html or ""):
        if kind == "text":
            pending.append(value)
            continue
        if value in BLOCKS:
            close()
        elif value == "br":
            pending.append(" ")
        penalty += weights.get(value, rest)
    close()
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for i, (cost, words) in enumerate(scores):
        if total - cost <= 0:
            total, start = 0.0, i
        else:
            total -= cost
        total += words
        if total > best:
            best, best_from, best_to = total, start, i + 1
    return "\n".join(blocks[best_from:best_to])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in utf8.slices(batches, "html"):
        for html in batch.column("html").to_pylist():
            counts.update((value if value in BLOCKS or value in _EMPTY or len(value) < 7 else OTHER, inside)
                          for kind, value, inside in parts(html) if kind == "tag")
    if counts:
        names, inside = zip(*counts)
        yield pa.record_batch({"tag": pa.array(names, pa.string()), "inside": pa.array(inside), "n": pa.array(counts.values(), pa.int64())})


def tag_weights(pages: DataFrame) -> dict[str, float]:
    """What each tag takes from the score, learned from all pages that mark their article.

    A tag as common inside articles as elsewhere, or more so, takes the least.
    Rare tags share one weight, that of OTHER.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html")
    counts = tables.checkpointed(labelled.mapInArrow(_tally, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    ))
    common = counts.where(F.col("tag") != OTHER).orderBy(F.desc("n"), "tag").limit(MOST_TAGS).collect()
    total = counts.agg(F.sum("inside").alias("inside"), F.sum("n").alias("n")).first()
    rest = {k: (total[k] or 0) - sum(r[k] for r in common) for k in ("inside", "n")}
    rows = common + ([Row(tag=OTHER, **rest)] if rest["n"] else [])
    inside, outside = sum(r.inside for r in rows) + 1, sum(r.n - r.inside for r in rows) + 1
    odds = {r.tag: np.log((r.n - r.inside + 0.5) / outside) - np.log((r.inside + 0.5) / inside) for r in rows}
    return {tag: float(np.clip(x, LEAST, MOST)) for tag, x in odds.items()} | dict.fromkeys(ARTICLE | {"br"}, LEAST)


def main_texts(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """One row per page: page_id, url, text and n_chars. A null page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in utf8.slices(batches, "html"):
            texts = [extract(html, weights) for html in batch.column("html").to_pylist()]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = tables.read(spark, data_dir, "pages")
    return main_texts(pages, tag_weights(pages))
