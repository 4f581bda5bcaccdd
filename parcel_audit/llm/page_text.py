"""Extract the main text of web pages by comparing each page with its nearest neighbour on the site.

Pages are sorted by host and URL path over the whole cluster. Pages of one site
whose paths are close come from one template, so the lines that two neighbours
share, aligned by their longest common subsequence, are the template's and are
deleted wherever they stand, a ``main`` element around the whole page included.
The markup overrules this for single blocks: what stands in menus, headers,
footers, sidebars, notices, adverts, forms or reader comments goes even if no
neighbour has it, and what stands in an article element stays even if two
articles quote the same passage. Text outside of articles is no less a page's own.

Defined results: null or empty html gives an empty text; a page whose host has no
other page in reach, or only copies of it, is judged by its markup alone;
repeated rows give repeated rows; cut-off html is read up to where it ends.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|head|template|noscript|iframe|svg|select|textarea|button|canvas|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
JUNK_TAGS = frozenset("nav footer aside form dialog menu".split())
NAME = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
JUNK_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|login|masthead|menu|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|"
    r"search|share|sharing|sidebar|signup|site-header|skip|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
ARTICLE_NAME = re.compile(r"(?:^|\s)(?:articleBody|article-body|post-content|entry-content|article-content)(?=$|\s)", re.I)
HEADER_NAME = re.compile(r"(?:^|[\s_-])header(?=$|[\s_-])", re.I)


class Page(NamedTuple):
    """A page's text blocks in order, and where each one stands."""
    host: str
    path: str
    blocks: list[str]
    places: list[str]   # "article", "junk" or "" (neither)


def text_blocks(source: str) -> tuple[list[str], list[str]]:
    """The text blocks of an html page, white space collapsed, and the place of each."""
    blocks, places, parts = [], [], []
    open_tags: list[tuple[str, str]] = [("", "")]   # (tag, place)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(text)
            places.append(open_tags[-1][1])
        parts.clear()

    at = 0
    for m in TOKEN.finditer(source):
        parts.append(source[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if m[1]:
            end_block()
        elif tag == "br":
            parts.append(" ")
        elif not tag:
            continue
        elif tag in INLINE and not NAME.search(m[4]):
            continue
        elif m[2]:
            if any(t == tag for t, _ in open_tags):
                end_block()
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE:
                end_block()
            if tag == "p" and open_tags[-1][0] == "p":
                open_tags.pop()
            place = _place(tag, m[4], open_tags[-1][1])
            if tag in INLINE and place != open_tags[-1][1]:
                end_block()
            open_tags.append((tag, place))
        elif tag not in INLINE:
            end_block()
    parts.append(source[at:])
    end_block()
    return blocks, places


def _place(tag: str, attributes: str, outer: str) -> str:
    if outer == "junk" or tag in JUNK_TAGS:
        return "junk"
    names = " ".join(x.strip("\"'") for x in NAME.findall(attributes))
    if JUNK_NAME.search(names) and tag not in ("body", "html"):
        return "junk"
    if outer != "article" and (tag == "header" or HEADER_NAME.search(names)):
        return "junk"
    return "article" if tag == "article" or ARTICLE_NAME.search(names) else outer


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of two lists of lines."""
    found_at = defaultdict(list)
    for j, line in enumerate(b):
        found_at[line].append(j)
    ends: list[int] = []       # smallest end in b of a common subsequence of each length
    chains: list[tuple] = []   # the positions in a behind it, as linked pairs
    for i, line in enumerate(a):
        for j in reversed(found_at.get(line, ())):
            k = bisect_left(ends, j)
            if k == len(ends) or ends[k] != j:
                chain = (i, chains[k - 1] if k else None)
                ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    kept, chain = set(), chains[-1] if chains else None
    while chain:
        kept.add(chain[0])
        chain = chain[1]
    return kept


def main_text(page: Page, neighbour: Page | None) -> str:
    """Delete the lines shared with the neighbour, but for those that the markup places in an article."""
    shared = common_lines(page.blocks, neighbour.blocks) if neighbour else set()
    return "\n\n".join(block for i, (block, place) in enumerate(zip(page.blocks, page.places))
                       if place == "article" or not place and i not in shared)


def _same_start(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _nearest(page: Page, before: Page | None, after: Page | None) -> Page | None:
    near = [p for p in (before, after) if p and p.host == page.host and p.blocks != page.blocks]
    return max(near, key=lambda p: _same_start(page.path, p.path), default=None)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk through sorted pages, holding only the neighbours of the current one."""
    before: Page | None = None
    waiting: tuple | None = None
    out: list[tuple] = []
    for batch in batches:
        for page_id, url, source, host, path in batch.itertuples(index=False):
            page = Page(host, path, *text_blocks(source or ""))
            if waiting:
                out.append((*waiting[:2], main_text(waiting[2], _nearest(waiting[2], before, page))))
                if waiting[2].blocks != page.blocks or waiting[2].host != page.host:
                    before = waiting[2]
            waiting = (page_id, url, page)
        yield _rows(out)
        out = []
    if waiting:
        yield _rows([(*waiting[:2], main_text(waiting[2], _nearest(waiting[2], before, None)))])


def _rows(out: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(out, columns=["page_id", "url", "text"])
    table["page_id"] = table["page_id"].astype("Int64")
    return table


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page.

    The sort is by ranges of (host, path), so a host with a large share of all
    pages is spread over many tasks.
    """
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long"), "url", "html",
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*)?([^?#]*)", 1).alias("path"))
    order = ["host", "path", "url", "page_id"]
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_extract, "page_id long, url string, text string"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages and its length in code points."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
