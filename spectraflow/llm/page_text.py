"""Main text of web pages by a style tree per site.

Pages of one host share their layout.  Their elements are merged by style
path (tags and class names from the root), and every node of this tree gets an
importance from two sides.  Presentation: elements that serve navigation,
advertising, forms, notices or comments have none, and neither has text outside
of the article where a page marks one.  Content: the entropy of the texts that a
node shows over the host's different pages; a node that shows nearly the same
text everywhere is part of the template.  Paragraphs and other prose share one
path within a page, so each of their texts is a node of its own, which belongs to
the template when most pages of the host show it.  Prose inside a marked article
is important by its place and stays.  Branches of low importance are taken out
of each page, and the blocks that remain are its text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import Workspace

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden\b(?!\s*=\s*["']?until)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose inside is never text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg math select object".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
# Elements that serve the site and not the article.
SERVING = frozenset("nav footer aside form button dialog menu head".split())
# Class names, ids and roles of such elements; they say nothing on elements that hold the whole page or article.
SERVING_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent contentinfo cookie cookies disqus disclaimer footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice notices pagination pager popup promo promotion related reply replies respond search
    share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
WRAPPERS = frozenset("html body main article".split())
# Elements of prose: they hold many texts under one path, so each text is judged by itself.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dd dt td th figcaption article main body html".split())
# An opening element ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

LEAST_PAGES = 8
LEAST_ENTROPY = 0.3
PAGE = -1  # the node that stands for a whole page


def blocks(html: str) -> Iterator[tuple[int, str, bool, str]]:
    """Blocks of a page in order: style path, kind of region, whether its element is prose, and text.

    The region is ``article``, ``main`` or empty.  Text of elements that
    serve the site is left out.  Markup may be broken: unclosed elements end
    with their parents and stray end tags are ignored.
    """
    stack: list[tuple[str, int, str, bool]] = [("", 0, "", False)]  # tag, path, region, left out
    parts: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[int, str, bool, str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            holder = next((x for x in reversed(stack) if x[0] not in INLINE), stack[0])
            yield holder[1], holder[2], holder[0] in PROSE or not holder[0], text

    while True:
        match = MARKUP.search(html, at)
        if not stack[-1][3]:
            parts.append(html[at:match.start() if match else len(html)])
        if not match:
            break
        at = match.end()
        closing, tag, inside = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            yield from flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in RAW and not inside.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        ends = ENDS.get(tag, set() if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] not in INLINE and stack[i][0] not in ("p", "td", "th"):
                break
        _, path, region, out = stack[-1]
        names = " ".join(NAMES.findall(inside)).lower() if inside else ""
        words = set(re.sub("[\"']", " ", names).split())
        out = out or tag in SERVING or (tag == "header" and not region) or (
            tag not in WRAPPERS and not words.isdisjoint(SERVING_NAMES)) or (
            bool(inside) and HIDDEN.search(inside) is not None)
        region = region or (tag if tag in ("article", "main") else "main" if "main" in words and "role" in inside else "")
        if tag == "article":
            region = tag
        style = re.sub(r"\d+", "0", f"/{tag}.{names}")
        stack.append((tag, path if tag in INLINE else zlib.crc32(style.encode("utf-8", "replace"), path), region, out))
    yield from flush()


def node(path: int, prose: bool, text: str) -> int:
    """A block's node in the style tree: its path, or for prose its text."""
    return (1 << 32) + zlib.crc32(text.encode("utf-8", "replace")) if prose else path


def _important(region: str, prose: bool) -> bool:
    """Whether a block's elements alone make it part of the article."""
    return prose and region == "article"


def _of_article(found: list[tuple[int, str, bool, str]]) -> list[tuple[int, str, bool, str]]:
    regions = {region for _, region, _, _ in found}
    best = "article" if "article" in regions else "main" if "main" in regions else ""
    return [block for block in found if not best or block[1] == best]


def article_blocks(html: str) -> list[tuple[int, bool, str]]:
    """Blocks of the article; of the main region where there is no article; else of the whole page."""
    return [(path, prose, text) for path, _, prose, text in _of_article(list(blocks(html)))]


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def template_nodes(pages: DataFrame) -> DataFrame:
    """Nodes of low importance: one row per host with the array ``nodes``.

    All blocks of a page count, those outside of its article included.  A node
    is judged where at least ``LEAST_PAGES`` different pages of the host show
    it.  Copies of a page count once, so they don't make its text look like a
    template.
    """
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                shown: dict[int, int] = {}
                page = 0
                found = list(blocks(html.as_py() or ""))
                for *_, text in _of_article(found):
                    page = zlib.crc32(text.encode("utf-8", "replace"), page)
                for path, _, prose, text in found:
                    at = node(path, prose, text)
                    shown[at] = 0 if prose else zlib.crc32(text.encode("utf-8", "replace"), shown.get(at, 0))
                rows += [(site, at, content, page) for at, content in [(PAGE, 0), *shown.items()]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["host", "node", "content", "page"])

    seen = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(
        contents, "host string, node bigint, content bigint, page bigint").distinct()
    per_text = seen.groupBy("host", "node", "content").agg(F.count("*").alias("n"))
    nodes = per_text.groupBy("host", "node").agg(
        F.sum("n").alias("n"), (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("entropy"))
    nodes = Workspace(pages.sparkSession, "style-tree").store(
        nodes.filter((F.col("n") >= LEAST_PAGES) & (F.col("entropy") < LEAST_ENTROPY * F.log("n"))), "nodes")
    sizes = nodes.filter(F.col("node") == PAGE).select("host", F.col("n").alias("n_pages"))
    recurs = (F.col("node") < 1 << 32) | (F.col("n") > (1 - LEAST_ENTROPY) * F.col("n_pages"))
    return (nodes.filter(F.col("node") != PAGE).join(sizes, "host").filter(recurs)
            .groupBy("host").agg(F.collect_set("node").alias("nodes")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; empty if there is none or ``html`` is null.

    White space within a block becomes one space and blocks are joined by one.
    Columns other than ``html`` are kept.
    """
    @F.pandas_udf("string")
    def main_text(html: pd.Series, left_out: pd.Series) -> pd.Series:
        out = []
        for page, nodes in zip(html, left_out):
            skip = set() if nodes is None else {*nodes}
            out.append(" ".join(text for path, region, prose, text in _of_article(list(blocks(page or "")))
                                if not skip or _important(region, prose) or node(path, prose, text) not in skip))
        return pd.Series(out, dtype=object)

    templates = Workspace(pages.sparkSession, "page-text").store(template_nodes(pages), "templates")
    templates = templates.select(F.col("host").alias("_host"), F.col("nodes").alias("_nodes"))
    others = [c for c in pages.columns if c not in ("html", "text")]
    return pages.join(templates, host(F.col("url")) == F.col("_host"), "left").select(
        *others, main_text("html", "_nodes").alias("text"))
