"""Main text of web pages, with the pages of a host agreeing on where it stands.

Each page is read into blocks of text, every block with the path of containers it
stands in.  A path step is a tag with its classes, digits left out, so that pages made
from one template share their paths.  Parts that are never article text (menus,
headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and
styles) are left out by tag, class, id or role.  Names say little about wrappers, so a part
stays if it holds the page's only article, or most of the text where the article stands.

Blocks that are mostly links are menus or teasers rather than prose.  A page votes for the
deepest container that holds all its prose, or for the article or main element around that.
If it has an article or main element with prose, only prose in such elements counts.  Spark
counts the votes of each host, and every page is then read again: what stands beside the
host's winning container is left out.  A page made from another template, with little of its
prose there, goes by its own vote.

* Null or empty pages have an empty text.  Pages whose address has no host form one
  group.  Ties in the vote go to the path that sorts last.
* Elements nested deeper than 512 levels count as part of the one at that level.
* Character references are decoded, white space within a block becomes one space, and
  blocks are joined in page order by one line end.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from velostar.llm.rows import Parts, checkpointed, fields, map_texts
from velostar.operators.joins import broadcast_if_small

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*)>"""
    r"""|<[/a-zA-Z][^>]*\Z""",  # a tag that the page's end cuts off
    re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript template xmp iframe".split())

#: Elements that are never part of an article's text.
_LEFT_OUT = _RAW | frozenset(
    "head nav header footer aside button select dialog menu svg canvas object".split())

#: Whole names in a class, id or role that mark a part as something else than article text.
_ASIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "sidebar aside widget related recommended nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer copyright comment comments disqus respond reply replies cookie cookies "
    "consent notice notices notification alert popup modal overlay newsletter subscribe signup "
    "login share sharing social search form toolbar pagination pager contentinfo complementary "
    "site-header page-header site-footer page-footer main-nav site-nav nav-menu main-menu "
    "comment-list comments-area comment-body comment-form related-posts related-articles "
    "share-buttons social-share social-links cookie-banner cookie-notice ad-container ad-banner".split())

#: Elements that hold blocks; their paths are voted on.
_CONTAINERS = frozenset(
    "body main article section div td th table tr tbody ul ol dl blockquote figure details".split())

#: Elements that begin and end a block without being containers.
_BLOCKS = frozenset(
    "html p h1 h2 h3 h4 h5 h6 li dt dd pre address hr figcaption summary caption thead tfoot "
    "fieldset center".split())

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that end where the next one of their kind begins.
_UNCLOSED = frozenset("p li dt dd option".split())

#: Elements that hold an article.
_ARTICLES = frozenset(("article", "main"))

#: Share of a page's text that counts as most of it.
MOST = 0.8

#: Share of a page's prose that the host's container has at least, if the page is of its template.
LEAST = 0.2

#: Levels of nesting that are told apart.
_LEVELS = 512


def _is_aside(attributes: str) -> bool:
    return any(name.strip("-_0123456789") in _ASIDE
               for m in _NAMES.findall(attributes) for name in "".join(m[1:]).lower().split())


def _step(tag: str, attributes: str) -> str:
    for name, *value in _NAMES.findall(attributes):
        if name.lower() == "class":
            words = sorted(set(re.sub(r"\d+", "", "".join(value).lower()).split()))
            return ".".join([tag, *words])
    return tag


class _Open(NamedTuple):
    """An open element: its tag, its container path and the numbers of the doubtful parts around."""

    tag: str
    path: str
    parts: tuple[int, ...] = ()


class Block(NamedTuple):
    """A text with its container path, and whether it is more than links."""

    path: str
    text: str
    prose: bool


def blocks(html: str) -> list[Block]:
    """The blocks of text that may belong to an article."""
    stack = [_Open("", "")]
    opened: Counter[str] = Counter()  # tags on the stack
    skipped: list[str] = []  # open elements from the one that is left out
    text: list[str] = []
    in_link, linked = False, 0  # and the length of the links in ``text``
    found: list[tuple[Block, tuple[int, ...]]] = []
    beside: list[bool] = []  # for each doubtful part, whether it stands outside all articles
    holders: set[int] = set()  # doubtful parts that are or hold an article
    has_article = False  # outside all doubtful parts
    at, end = 0, len(html)

    def flush() -> None:
        nonlocal linked
        if text:
            if joined := " ".join(unescape("".join(text)).split()):
                size = sum(len(t.strip()) for t in text)
                found.append((Block(stack[-1].path, joined, 2 * linked <= size), stack[-1].parts))
            text.clear()
            linked = 0

    def pop() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    while at < end:
        markup = _MARKUP.search(html, at)
        if not skipped:
            text.append(html[at:markup.start() if markup else end])
            linked += len(text[-1].strip()) if in_link else 0
        if not markup:
            break
        at = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if skipped:
            if closing and tag in skipped:
                while skipped.pop() != tag:
                    pass
            elif not closing and tag in _ARTICLES and skipped[0] in ("nav", "header", "head"):
                skipped.clear()  # a menu that was never closed
            elif not closing and tag == skipped[-1] and tag not in _VOID:
                skipped.append(tag)
            elif not closing and tag == "body" and skipped[0] == "head":
                skipped.clear()
            if skipped or closing:
                continue
        inner = stack[-1].tag  # other than containers only doubtful parts are on the stack
        if not closing and inner in _UNCLOSED and (
                tag == inner or inner == "p" and (tag in _CONTAINERS or tag in _BLOCKS)):
            flush()
            pop()
        doubtful = not closing and tag not in _VOID and tag not in ("html", "body") and (
            tag == "form" or _is_aside(attributes)) and not attributes.endswith("/") and len(stack) < _LEVELS
        if not closing and tag in _LEFT_OUT and not attributes.endswith("/"):
            flush()
            if tag in _RAW:
                stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = stop.end() if stop else end
            else:
                skipped.append(tag)
        elif closing and (tag in _CONTAINERS or opened[tag]):
            flush()
            if opened[tag]:
                while pop() != tag:
                    pass
        elif not closing and (doubtful or tag in _CONTAINERS):
            flush()
            path, parts = stack[-1].path, stack[-1].parts
            if tag in _ARTICLES and not doubtful:
                holders.update(parts)
                has_article |= not parts
            if doubtful:
                if tag in _ARTICLES and not parts:
                    holders.add(len(beside))
                parts += (len(beside),)
                beside.append(not any(opened[x] for x in _ARTICLES))
            if tag in _CONTAINERS and len(stack) < _LEVELS:
                path += "/" + _step(tag, attributes)
            stack.append(_Open(tag, path, parts))
            opened[tag] += 1
        elif tag in _BLOCKS:
            flush()
        elif tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not closing
        elif not closing and tag == stack[-1].tag:
            stack.append(stack[-1])
            opened[tag] += 1
    flush()
    held = [0] * len(beside)
    for block, parts in found:
        for part in parts:
            held[part] += len(block.text)
    most = MOST * sum(len(block.text) for block, _ in found)
    kept = {part for part, size in enumerate(held) if not (has_article and beside[part]) and (
        size >= most or part in holders and not has_article)}
    return [block for block, parts in found if kept.issuperset(parts)]


def _article_step(steps: list[str]) -> int:
    """The place of the outermost article or main element in a path, or -1."""
    return next((k for k, step in enumerate(steps) if step.partition(".")[0] in _ARTICLES), -1)


def own_choice(found: list[Block]) -> str:
    """The path of the deepest container that holds all prose, or of the article around it."""
    paths = [path.split("/") for path in {b.path for b in found if b.prose} or {b.path for b in found}]
    steps = os.path.commonprefix([p for p in paths if _article_step(p) >= 0] or paths)
    return "/".join(steps[:_article_step(steps) + 1] or steps)


def _inside(found: list[Block], path: str) -> list[Block]:
    return [b for b in found if b.path == path or b.path.startswith(path + "/")]


def main_text(html: str, winner: str | None) -> str:
    """The text in the host's winning container, or in the page's own choice."""
    found = blocks(html)
    if not found:
        return ""
    own = own_choice(found)
    inside = _inside(found, own if winner is None or _article_step(own.split("/")) >= 0 else winner)
    prose = sum(len(b.text) for b in inside if b.prose)
    if prose < LEAST * sum(len(b.text) for b in found if b.prose) or not inside:
        inside = _inside(found, own)
    return "\n".join(b.text for b in inside)


def _votes(texts: pa.Array) -> Parts:
    paths = []
    for html in texts.to_pylist():
        found = blocks(html) if html else []
        paths.append(own_choice(found) if found else None)
    yield len(paths), [pa.array(paths, pa.string())]


def _extract(pages: pa.Array, winners: pa.Array) -> Parts:
    texts = [main_text(html or "", winner) for html, winner in zip(pages.to_pylist(), winners.to_pylist())]
    yield len(texts), [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """One row per page: the id and url columns, ``text`` and ``n_chars``."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")),
                                    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    votes = map_texts(pages, [host.alias("host")], html_col, fields(path=StringType()), lambda: _votes)
    winners = checkpointed(
        votes.where("path is not null").groupBy("kept.host", "path").count()
        .groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
        .select(F.col("host").alias("winner_host"), F.col("path").alias("winner")))
    rows = pages.select(F.struct(id_col, url_col).alias("page"), host.alias("host"),
                        F.col(html_col).alias("html"))
    rows = rows.join(broadcast_if_small(winners), F.col("host") == F.col("winner_host"), "left")
    return map_texts(rows, ["page"], ["html", "winner"], fields(text=StringType(), n_chars=LongType()),
                     lambda: _extract).select("kept.page.*", "text", "n_chars")

