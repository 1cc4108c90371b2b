"""The main text of web pages, without what a page shares with its neighbours on the same host."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.stored import stored, text_session
from rallypoint.operators.merge import consecutive_ids

#: Neighbouring pages that one task compares.
BLOCK = 64

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?|<[!?/][^>]*>?""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)

# elements whose content is text for the browser, not for readers
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# elements that start and end a line of text
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend",
          "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
CELLS = {"td", "th"}
CONTENT = {"article", "main", "articlebody"}
# elements and names (classes, ids, roles) of what surrounds an article; an article inside them still counts
AROUND = {"nav", "header", "footer", "navigation", "menu", "navbar", "breadcrumb", "breadcrumbs", "masthead", "topbar", "banner", "contentinfo",
          "sidebar", "search", "toolbar"}
# and of what is never part of one, wherever it stands
APART = {"aside", "form", "button", "select", "noscript", "template", "svg", "math", "object", "canvas", "audio", "video", "dialog", "complementary",
         "alert", "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent",
         "gdpr", "notice", "notices", "popup", "modal", "newsletter", "subscribe", "signup", "paywall", "share", "sharing", "social", "related",
         "recommended", "comment", "comments", "commentlist", "disqus", "replies", "respond"}


# what markup says of a line: it surrounds the article, it is no part of one, nothing, or it is one
SURROUNDING, SEPARATE, OPEN, ARTICLE = range(4)
_ENDS = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in RAW}


class Line(NamedTuple):
    text: str
    kind: int


def page_lines(html: str | None) -> list[Line]:
    """The text blocks of a page in order, with what markup says of each."""
    html = html or ""
    out: list[Line] = []
    parts: list[tuple[str, int]] = []
    stack: list[tuple[str, int]] = []
    spoken: set[str] = set()
    kind, at = OPEN, 0

    def end_line() -> None:
        if len(parts) == 1:
            text, k = parts[0]
            if text := " ".join(text.split()):
                out.append(Line(text, k))
            parts.clear()
            return
        kept = " ".join("".join(text for text, k in parts if k >= OPEN).split())
        if kept:
            out.append(Line(kept, max(k for text, k in parts if not text.isspace())))
        elif gone := " ".join("".join(text for text, _ in parts).split()):
            out.append(Line(gone, parts[0][1]))
        parts.clear()

    while at < len(html):
        mark = html.find("<", at)
        tag = _TAG.match(html, mark) if mark >= 0 else None
        if not tag:  # text up to the next tag, or a mark that begins none
            mark = len(html) if mark < 0 else mark + 1
        if at < mark:
            parts.append((unescape(html[at:mark]), kind))
        if not tag:
            at = mark
            continue
        at = tag.end()
        name = (tag[2] or "").lower()
        block = name in BLOCKS
        if block and parts:
            end_line()
        if not name or name in VOID or name in CELLS:
            if name in CELLS or name == "br":
                parts.append((" ", kind))
            continue
        if tag[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
                if not block and stack[i][0] in BLOCKS:
                    break
        elif name in RAW:
            end = _ENDS[name].search(html, at)
            at = end.start() if end else len(html)
        else:
            if block:  # a paragraph or item ends where the next block begins
                last = len(stack) - 1
                while last >= 0 and stack[last][0] not in BLOCKS:
                    last -= 1
                if last >= 0 and (stack[last][0] == "p" or stack[last][0] == name == "li"):
                    del stack[last:]
            outer = stack[-1][1] if stack else OPEN
            own = (_kind if len(tag[3]) < 200 else _kind.__wrapped__)(name, tag[3], outer)
            # an inline element matters if it says something, or stands in one of its name that does
            if block or own != outer or name in spoken:
                stack.append((name, own))
                if not block:
                    spoken.add(name)
        kind = stack[-1][1] if stack else OPEN
    if parts:
        end_line()
    return out


@lru_cache(1 << 14)
def _kind(name: str, attributes: str, outer: int) -> int:
    """What the opening tag of an element says of its lines, within an element of kind ``outer``."""
    if outer == SEPARATE or name in ("html", "body"):
        return outer
    if not attributes:
        return SEPARATE if name in APART else ARTICLE if name in CONTENT else SURROUNDING if name in AROUND and (outer, name) != (ARTICLE, "header") else outer
    values = ["".join(m).lower() for m in _NAMES.findall(attributes)]
    words = {name}.union(*(() if re.match("(has|no|with)-", v) else re.split("[^a-z0-9]+", v) for value in values for v in value.split()))
    if words & APART or _HIDDEN.search(attributes):
        return SEPARATE
    if name in CONTENT or CONTENT.intersection(values):
        return ARTICLE
    if words & (AROUND - {"header"} if outer == ARTICLE else AROUND):  # the header of an article is part of it
        return SURROUNDING
    return outer


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The input rows with ``text``, the main text of the page, instead of the html.

    Each page is compared with the pages before and after it in the order of URL paths on its
    host. The longest common subsequence of their lines is what the site puts on its pages, and
    these lines go. Lines inside an element that declares the article stay, as articles quote and
    repeat each other; a neighbour with the page's longest line is a copy and tells nothing.
    Markup then removes what no neighbour shares: menus, forms, adverts, comments and the like, and
    all other lines of a page that declares an article. Each line is one block of the page with
    character references decoded and white space turned into single spaces; lines are joined by a
    line feed. A null or empty page has an empty text, and a null URL counts as a host of its own.
    """
    text_session(pages)
    key = F.xxhash64(id_col, url_col, html_col)
    found = stored(shared_lines(pages.select(key.alias("key"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))), "shared-lines")
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*kept).alias("_row"), F.col(html_col).alias("_html"), key.alias("_key"))
    joined = rows.join(found.select(F.col("key").alias("_key"), F.col("lines").alias("_lines")), "_key", "left")
    return joined.select("_row.*", F.arrow_udf(_text, "string")("_html", "_lines").alias("text"))


def shared_lines(pages: DataFrame) -> DataFrame:
    """The numbers of the lines that pages (key, url, html) share with their neighbours: key, lines.

    Only hashes of lines move. All pages stand in one order, so a large host spreads over many tasks,
    and each task also gets the pages next to its own.
    """
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][^:/?#]*:)?//([^/?#]*)", 1)
    path = F.regexp_replace(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][^:/?#]*:)?//[^/?#]*", "")
    lines = pages.select(F.lower(host).alias("host"), path.alias("path"), "key", F.arrow_udf(_line_hashes, "struct<hashes: array<long>, open: array<boolean>, longest: long>")("html").alias("page"))
    placed = consecutive_ids(lines.dropDuplicates(["key"]), ["host", "path", "key"], -1, "place")
    blocks = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.floor((F.col("place") + d) / BLOCK)))
    dealt = placed.select("host", "key", "place", "page.*", F.explode(blocks).alias("block"))
    return dealt.groupBy("block").applyInPandas(_compare, "key long, lines array<int>")


def _compare(key: tuple, pages: pd.DataFrame) -> pd.DataFrame:
    pages = pages.sort_values("place")
    rows = list(pages.itertuples(index=False))
    out = []
    for i, page in enumerate(rows):
        if page.place // BLOCK != key[0] or not page.open.any():
            continue
        shared = set()
        for other in rows[max(i - 1, 0) : i] + rows[i + 1 : i + 2]:
            if other.host == page.host and page.longest not in other.hashes:
                shared.update(common_lines(page.hashes.tolist(), other.hashes.tolist()))
        lines = [n for n in sorted(shared) if page.open[n]]
        if lines:
            out.append((page.key, lines))
    return pd.DataFrame(out, columns=["key", "lines"])


def common_lines(a: list, b: list) -> list[int]:
    """The places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    known = set(b[start : len(b) - end])
    left = [i for i in range(start, len(a) - end) if a[i] in known]
    known = {a[i] for i in left}
    right = [x for x in b[start : len(b) - end] if x in known]
    return [*range(start), *(left[i] for i in _subsequence([a[i] for i in left], right)), *range(len(a) - end, len(a))]


def _subsequence(a: list, b: list) -> list[int]:
    """Splits ``a`` in halves and ``b`` where their common subsequences are longest together, so memory stays linear."""
    if not a or not b:
        return []
    if len(a) == 1:
        return [0] if a[0] in b else []
    half = len(a) // 2
    ahead, back = _lengths(a[:half], b), _lengths(a[:half - 1 : -1], b[::-1])[::-1]
    cut = int(np.argmax(ahead + back))
    return _subsequence(a[:half], b[:cut]) + [half + i for i in _subsequence(a[half:], b[cut:])]


def _lengths(a: list, b: list) -> np.ndarray:
    """How long a common subsequence of ``a`` and each beginning of ``b`` can be; all beginnings at once, as bits."""
    places: dict = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    bits = full
    for x in a:
        hit = bits & places.get(x, 0)
        bits = (bits + hit | bits - hit) & full
    ones = np.unpackbits(np.frombuffer(bits.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(1 - ones.astype(np.int64))])


def _line_hashes(html: pa.Array) -> pa.Array:
    """Each line's hash, whether it may go as a shared line, and the hash of the longest line."""
    out = []
    for page in html:
        found = page_lines(page.as_py())
        hashes = pd.util.hash_array(np.array([x.text for x in found], object), categorize=False).view(np.int64).tolist() if found else []
        longest = max(range(len(found)), key=lambda i: (found[i].kind >= OPEN, len(found[i].text)), default=None)
        out.append({"hashes": hashes, "open": [x.kind != ARTICLE for x in found], "longest": None if longest is None else hashes[longest]})
    return pa.array(out, pa.struct([("hashes", pa.list_(pa.int64())), ("open", pa.list_(pa.bool_())), ("longest", pa.int64())]))


def _text(html: pa.Array, shared: pa.Array) -> pa.Array:
    out = []
    for page, gone in zip(html, shared):
        drop = set(gone.as_py() or ())
        left = [x for i, x in enumerate(page_lines(page.as_py())) if i not in drop]
        least = max((x.kind for x in left), default=OPEN)
        out.append("\n".join(x.text for x in left if x.kind == least >= OPEN))
    return pa.array(out, pa.string())
