"""Main text of web pages by a style tree of each site.

The pages of a host are merged into one style tree: a node for every path of
elements with their classes, holding the different contents seen there. A
node's importance is the entropy of its contents over the host's pages, from 0
(the same on every page: menus, notices) to 1 (always different). Text in
branches of low importance is removed from each page. How much importance a
branch needs depends on where it is: less in an article, and there more if a
part of its names speaks of something else. Pages of a host with the same text
count once, so that an article copied to many pages stays whole.

A line that most pages of a host repeat is a notice, even if it is a plain
paragraph of an article. It is removed from pages that say something of
their own in at least as many blocks.

Elements that say outright that they are no main text (comments, adverts,
forms, articles within an article, and so on) are removed whatever they hold,
so that they go from a site of one page as from a large one.

Null and empty pages, and pages without text, give an empty text. Pages
without a readable host form one site. Broken markup is read as browsers do:
unclosed elements end with their parents, and a tag cut off at the end of the
page is dropped.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import prepare, stored

#: Comments, declarations, raw-text elements and tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strong "
                   "strike sub sup time tt u var wbr".split())
#: Inline elements that go on in the next block if they are still open.
FORMATTING = frozenset("a b code em font i s small strike strong tt u".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
                   "nav ol p pre section table ul".split())
#: Elements that are no part of a page's main text.
APART = frozenset("nav footer aside form button dialog head menu".split())
#: The same said by a class, an id or a role.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adslot banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social comment comments commentlist "
    "respond replies discussion disqus pagination pager toolbar search complementary contentinfo alert dialog hidden".split())
#: Of these, names that a part of an article may have, or its topic; there the style tree decides.
DOUBTFUL_NAMES = frozenset("header masthead banner promotion widget related search social login discussion replies complementary alert".split())
#: What adverts and comments are called, also where they are article elements or named by an id.
FOREIGN_NAMES = frozenset("ad ads advert adverts advertisement sponsored comment comments commentlist disqus".split())
#: Words that add nothing to the name before them, as in "comment-list".
HOLDER_NAMES = frozenset("area bar block body box container content form inner item items line link links list outer section slot text "
                         "thread unit wrap wrapper".split())
#: Names that an article gives to its own title part.
OWN_NAMES = frozenset("header masthead banner".split())
BESIDE = frozenset("has with no without not".split())
#: Elements that hold the main text whatever they are called.
WHOLE = frozenset("html body main".split())
NAME_PART = re.compile(r"[a-z]+|[0-9]+")
HEADING = re.compile("h[1-6]")

#: Short lines that ask the reader for something.
REQUEST = re.compile(r"(?:please )?(?:sign up|subscribe|register|log in|follow us|share this|accept (?:all )?cookies|(?:we|this (?:web)?site) uses? cookies)\b"
                     r"|(?:advertisement|sponsored)\W*$", re.I)
REQUEST_WORDS = 15

#: Branches less important than this are removed: outside articles, in articles,
#: and in articles if a name may speak of something else.
LEAST, LEAST_IN_ARTICLE, LEAST_IF_DOUBTED = 0.3, 0.1, 0.3
#: Importance of branches that too few pages show.
UNKNOWN = 0.5
#: Pages of a host that must show a branch before its contents say anything.
ENOUGH_PAGES = 5
#: Parts that the pages of a host are dealt to where they meet its style tree.
SPREAD = 32


def host(url: Column) -> Column:
    """Host of an address, lower-cased; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def says(value: str, names: frozenset[str]) -> bool:
    """Whether one of the names in an attribute is one of ``names``, or starts with one and adds nothing to it."""
    return any(parts and parts[0] in names and all(p in APART_NAMES or p in HOLDER_NAMES or p.isdigit() for p in parts[1:])
               for parts in map(NAME_PART.findall, value.lower().split()))


@lru_cache(maxsize=50_000)
def style(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, float]:
    """``(name, apart, least)`` of an element: its name in a path, whether it is no main text, and the importance it needs.

    An article's own header belongs to it, but an article inside it does not.
    Inside an article, an id or the later part of a name can as well be a
    heading or a topic; these only raise the importance needed.
    """
    apart = tag in APART or tag == "header" and not in_article or tag == "article" and in_article
    classes, least = [], LEAST_IN_ARTICLE if in_article or tag in ("article", "main") else LEAST
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "class":
            classes += value.split()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            apart = True
        if name in ("class", "id", "role") and tag not in WHOLE:
            sure = FOREIGN_NAMES if tag == "article" or name == "id" else APART_NAMES - DOUBTFUL_NAMES
            if says(value, sure) and not HEADING.fullmatch(tag):
                apart = True
            for parts in map(NAME_PART.findall, value.lower().split()):
                # "has-sidebar" and the like speak of what is beside the element.
                if parts and parts[0] not in BESIDE and any(p in APART_NAMES and not (in_article and p in OWN_NAMES) for p in parts):
                    if in_article:
                        least = max(least, LEAST_IF_DOUBTED)
                    elif tag != "article":
                        apart = True
    return tag + ("." + " ".join(sorted(classes)) if classes else ""), apart, least


def blocks(page: str | None) -> Iterator[tuple[str, float, int, str]]:
    """``(path, least, element, text)`` of every block of text that is not apart, in page order.

    It needs an importance of ``least``; ``element`` numbers the elements of the page.
    """
    # Open elements: tag, path, apart, in article, least, number.
    stack = [("", "", False, False, LEAST, 0)]
    text, at, elements = [], 0, 0
    muted, depth = None, 0  # an inline element that is apart: its text is left out without ending the block
    page = page or ""

    def block():
        done = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return done

    def close(tag):
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return

    for m in MARKUP.finditer(page):
        if muted is None:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if muted is not None:
            if tag == muted:
                depth += -1 if m[2] else 1
                if not depth:
                    muted = None
                continue
            # It also ends with its parent, which may be a paragraph that a new block closes.
            parent_ends = any(e[0] == tag for e in stack) if m[2] else (
                tag in ENDS_P and muted not in FORMATTING and any(e[0] == "p" for e in stack))
            if not parent_ends:
                continue
            muted = None
        if tag in INLINE:
            # Elements within a line are no nodes, so nothing more is known of them.
            if not m[2] and tag not in VOID and style(tag, m[4], stack[-1][3])[1]:
                muted, depth = tag, 1
            continue
        _, path, apart, _, least, element = stack[-1]
        if (done := block()) and not apart:
            yield path, least, element, done
        if m[2]:
            close(tag)
            continue
        if tag in VOID:
            continue
        if tag in ENDS_P and any(e[0] == "p" for e in stack):
            close("p")
        elif tag in ("li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
            close(tag)
        _, path, apart, article, least, _ = stack[-1]
        name, away, need = style(tag, m[4], article)
        if article:
            need = max(need, least)
        stack.append((tag, f"{path}/{name}", apart or away, article or tag == "article", need, elements := elements + 1))
    if muted is None:
        text.append(page[at:])
    if (done := block()) and not stack[-1][2]:
        yield stack[-1][1], stack[-1][4], stack[-1][5], done


def digest(*text: str) -> int:
    return int.from_bytes(blake2b("\n".join(text).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def node(path: str, least: float) -> int:
    """Number of a style tree's node; the same path may need different importance."""
    return digest(path, str(least))


def line(texts: list[str]) -> int:
    """Number of an element's own text."""
    return digest("line", *texts)


#: Stands for a whole page among its nodes and lines.
PAGE = 0


def style_nodes(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``(host, node, least, importance, pages)``: nodes by the importance that they need, and lines, which need none.

    Contents shrink to one row per host, node and content before a site's nodes
    are looked at. Importance is the entropy of the contents, over its largest
    possible value for so many of them. Pages with the same text count once.
    """
    @F.pandas_udf("array<struct<node:bigint,least:double,content:bigint,whole:bigint>>")
    def seen(texts: pd.Series) -> pd.Series:
        def nodes(page):
            by_node, by_element = defaultdict(list), defaultdict(list)
            for path, least, element, text in blocks(page):
                by_node[path, least].append(text)
                by_element[element].append(text)
            contents = [(node(*n), n[1], digest(*texts)) for n, texts in by_node.items()]
            lines = {line(texts) for texts in by_element.values()}
            whole = digest(*map(str, contents))
            return [{"node": n, "least": least, "content": c, "whole": whole} for n, least, c in
                    [*contents, *((number, None, 0) for number in lines), *([(PAGE, None, 0)] if contents else [])]]
        return texts.map(nodes)

    prepare(pages.sparkSession)
    contents = pages.select(host(F.col(url)).alias("host"), F.inline(seen(F.coalesce(F.col(page), F.lit(""))))).distinct().groupBy(
        "host", "node", "least", "content").agg(F.count(F.lit(1)).alias("n"))
    nodes = contents.groupBy("host", "node", "least").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("s"))
    entropy = F.log2("pages") - F.col("s") / F.col("pages")
    return nodes.select("host", "node", "least", "pages",
                        F.when(F.col("pages") > 1, entropy / F.log2("pages")).otherwise(1.0).alias("importance"))


def turned_nodes(nodes: DataFrame) -> DataFrame:
    """``(host, turned)``: a site's nodes whose importance speaks against what is taken of unknown ones, and its repeated lines.

    A list is no longer than a few pages of the site: it holds lines that most
    pages repeat, and nodes of the site's own style.
    """
    # Read three times below, so stored first.
    common = stored(nodes.where(F.col("pages") >= ENOUGH_PAGES), "style-nodes")
    sizes = common.where(F.col("node") == PAGE).select("host", F.col("pages").alias("of"))
    lines = common.where(F.col("least").isNull() & (F.col("node") != PAGE)).join(sizes, "host").where("2 * pages > of")
    branches = common.where((F.col("importance") < F.col("least")) == (F.lit(UNKNOWN) >= F.col("least")))
    return branches.select("host", "node").unionByName(lines.select("host", "node")).groupBy("host").agg(F.collect_list("node").alias("turned"))


@lru_cache(maxsize=1000)
def _as_set(numbers: bytes) -> frozenset[int]:
    return frozenset(np.frombuffer(numbers, dtype=np.int64).tolist())


def kept_blocks(page: str, turned: frozenset[int]) -> list[str]:
    """Blocks of a page's main text, given what is known of its site."""
    found = [(element, text) for path, least, element, text in blocks(page)
             if (UNKNOWN >= least) != (bool(turned) and node(path, least) in turned)]
    by_element = defaultdict(list)
    for element, text in found:
        by_element[element].append(text)
    gone = {e for e, texts in by_element.items() if asks(" ".join(texts))}
    repeated = {e for e, texts in by_element.items() if turned and line(texts) in turned} - gone
    # Where most of a page is repeated, the site holds several versions of it.
    if 2 * len(repeated) <= len(by_element) - len(gone):
        gone |= repeated
    return [text for element, text in found if element not in gone]


def asks(text: str) -> bool:
    return REQUEST.match(text) is not None and len(text.split()) <= REQUEST_WORDS


def main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page: the blocks of sufficient importance, joined by a space."""
    # Stored, so that its true size decides whether it is broadcast. If not, a site's pages still spread over SPREAD tasks.
    turned = stored(turned_nodes(style_nodes(pages, url, page)), "style-trees").select(
        F.col("host").alias("_host"), F.col("turned").alias("_turned"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))

    @F.pandas_udf("string")
    def extract(texts: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([" ".join(kept_blocks(text, frozenset() if k is None else _as_set(np.asarray(k, dtype=np.int64).tobytes())))
                          for text, k in zip(texts, known)], dtype=object)

    part = F.pmod(F.xxhash64(pages[page]), F.lit(SPREAD))
    return pages.join(turned, (host(pages[url]) == F.col("_host")) & (part == F.col("_part")), "left").withColumn(
        out, extract(F.coalesce(F.col(page), F.lit("")), F.col("_turned"))).drop("_host", "_turned", "_part")
