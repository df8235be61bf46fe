"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at its block-level tags. A block is described by its
word count and link density, those of its two neighbours, and where it stands:
inside the page's article, or inside an element that names itself as page
furniture (a menu, an advert, reader comments). A decision tree fitted to the
labelled blocks below keeps or drops each block. Word counts and links alone
can't tell a one-word paragraph from an advert of twenty words, hence the last two.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlens.llm.decision_tree import Node, fit
from shelterlens.llm.store import quoted, without
from shelterlens.sources.tables import read_table

#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|textarea|select|button|iframe|object|svg|math"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
FURNITURE_TAGS = frozenset("nav aside footer form header menu dialog".split())
ARTICLE_TAGS = frozenset(["article", "main"])
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())

#: Labelled blocks: words and link density of the block, of the one before and of the one after; inside an
#: article; inside furniture; whether the block is main text.
EXAMPLES = np.array([
    # paragraphs, headings and very short paragraphs of articles
    (85, 0.0, 40, 0.0, 60, 0.0, 1, 0, 1), (9, 0.0, 3, 1.0, 70, 0.0, 1, 0, 1), (1, 0.0, 90, 0.0, 45, 0.0, 1, 0, 1),
    (2, 0.0, 15, 0.0, 0, 0.0, 1, 0, 1), (30, 0.3, 50, 0.0, 12, 0.1, 1, 0, 1), (4, 1.0, 60, 0.0, 80, 0.0, 1, 0, 1),
    (12, 0.0, 12, 0.0, 8, 0.0, 1, 0, 1), (120, 0.02, 7, 0.0, 6, 1.0, 1, 0, 1), (3, 0.0, 20, 0.0, 2, 1.0, 1, 0, 1),
    (3, 0.0, 4, 0.0, 3, 0.0, 1, 0, 1), (6, 0.0, 3, 1.0, 4, 0.0, 1, 0, 1), (5, 0.0, 1, 1.0, 0, 0.0, 1, 0, 1),
    (2, 1.0, 3, 0.0, 2, 0.0, 1, 0, 1), (5, 1.0, 2, 1.0, 3, 1.0, 1, 0, 1), (7, 0.9, 30, 0.0, 6, 1.0, 1, 0, 1),
    (12, 0.8, 5, 1.0, 5, 0.0, 1, 0, 1), (1, 1.0, 2, 0.0, 40, 0.0, 1, 0, 1), (4, 0.6, 80, 0.0, 0, 0.0, 1, 0, 1),
    # menus, adverts, notices and reader comments, some of them inside the article
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 14, 0.0, 0, 1, 0),
    (14, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0), (45, 0.0, 3, 0.0, 50, 0.0, 0, 1, 0), (25, 0.1, 60, 0.0, 30, 0.0, 1, 1, 0),
    (70, 0.0, 80, 0.0, 20, 0.0, 1, 1, 0), (8, 0.1, 110, 0.0, 0, 0.0, 0, 1, 0), (5, 0.0, 40, 0.0, 6, 0.0, 1, 1, 0),
    # pages without such elements: long blocks with few links are text, as are short ones between them
    (60, 0.0, 5, 0.0, 40, 0.0, 0, 0, 1), (35, 0.1, 60, 0.0, 55, 0.05, 0, 0, 1), (28, 0.05, 2, 1.0, 90, 0.0, 0, 0, 1),
    (90, 0.0, 70, 0.0, 3, 1.0, 0, 0, 1), (24, 0.0, 30, 0.0, 5, 0.8, 0, 0, 1), (150, 0.2, 4, 0.0, 6, 0.5, 0, 0, 1),
    (6, 0.0, 65, 0.0, 70, 0.0, 0, 0, 1), (8, 0.0, 45, 0.0, 38, 0.1, 0, 0, 1), (5, 0.0, 50, 0.0, 95, 0.0, 0, 0, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 0, 0), (2, 1.0, 5, 0.9, 3, 1.0, 0, 0, 0), (40, 0.9, 3, 1.0, 6, 1.0, 0, 0, 0),
    (30, 0.7, 50, 0.0, 4, 1.0, 0, 0, 0), (6, 0.0, 3, 1.0, 5, 0.6, 0, 0, 0), (4, 0.0, 2, 0.0, 3, 0.0, 0, 0, 0),
    (7, 0.2, 80, 0.0, 4, 0.5, 0, 0, 0), (5, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0), (25, 0.8, 60, 0.0, 70, 0.0, 0, 0, 0),
])


@lru_cache(maxsize=1)
def tree() -> Node:
    return fit(EXAMPLES[:, :-1], EXAMPLES[:, -1], depth=6)


def _named_furniture(attributes: str) -> bool:
    return any(part in FURNITURE_NAMES for found in NAMES.findall(attributes)
               for part in re.split(r"[^a-z]+", "".join(found).lower()))


def blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link density, in an article, in furniture) of every block with text, in page order."""
    found, parts = [], []
    linked = articles = depth = 0
    in_link, container = False, ""

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n = text.count(" ") + 1
            found.append((text, n, min(linked / n, 1.0), int(articles > 0), int(depth > 0)))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    for tag in MARKUP.finditer(page):
        read(page[at:tag.start()])
        at = tag.end()
        ends, name = tag[2], (tag[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not ends
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
        if name in ARTICLE_TAGS:
            articles = max(articles + (-1 if ends else 1), 0)
            if not ends:
                depth = 0  # furniture left open before the article
        elif depth:
            depth += (name == container) * (-1 if ends else 1)
        elif not ends and name not in ("html", "body", "br") and (
                name in FURNITURE_TAGS and not (name == "header" and articles) or _named_furniture(tag[4])):
            if name in INLINE:
                close()
            container, depth = name, 1
    read(page[at:])
    close()
    return found


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks joined by an empty line; empty if there is none."""
    found = blocks(page or "")
    if not found:
        return ""
    own = np.array([b[1:3] for b in found], float)
    edge = np.zeros((1, 2))
    place = np.array([b[3:] for b in found], float)
    rows = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), place])
    return "\n\n".join(b[0] for b, share in zip(found, tree().predict(rows), strict=True) if share > 0.5)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the raw page in every row by its main ``text`` and that text's ``n_chars``.

    Null and empty pages have an empty text. Input columns named like a result
    column are replaced; all others stay.
    """
    text = F.pandas_udf(lambda raw: raw.map(main_text, na_action=None), "string")
    columns = [F.col(quoted(c)) for c in without(pages, [html_col, "text", "n_chars"]).columns]
    return (pages.select(*columns, text(F.coalesce(F.col(quoted(html_col)), F.lit(""))).alias("text"))
            .select(*columns, "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored page."""
    return extract(read_table(spark, tables, "pages").select("page_id", "url", "html"))
