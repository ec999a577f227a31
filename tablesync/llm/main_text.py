"""Extract the main text of web pages by line-block distribution.

A page becomes a list of text blocks.  Menus, forms, adverts and other page
furniture are left out, and link text counts as length zero.  Summed over a
sliding window, the lengths surge where article text begins and dive where it
ends.  Every stretch between a surge and a dive is kept whole, so short
paragraphs inside it stay, unless it is slight beside the page's densest text.
An element that a page marks as its article is kept whole if its text is dense
by the same measure; then nothing outside such elements counts.  Marked teasers
beside an unmarked story are thus passed over.
"""

from __future__ import annotations

import html
import re
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.corpus import map_texts, read, text_of

#: Blocks in the sliding window; a stretch ends where as many blocks in a row have no text of their own.
WINDOW = 3
#: A stretch is article text if its densest window holds this share of the page's densest.
SURGE = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|title|textarea|iframe)\b[^<>]*+>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^<>]*+>""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements that hold page furniture, and words that name it in class, id or role.
_FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "fieldset"}
_FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "overlay", "popup", "promo", "promotion", "related", "replies", "search",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# A class name that starts or ends so says what is beside the text or what kind of article it is, as in "has-sidebar".
_BESIDE, _ARTICLE = {"has", "no", "with", "without"}, "article"
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag in _FURNITURE and not (tag == "header" and in_article):
        return True
    if "=" not in attributes or in_article and tag == "header":
        return False
    for name in " ".join(m.strip("\"'") for m in _NAMED.findall(attributes)).split():
        words = re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if words and words[0] not in _BESIDE and words[-1] != _ARTICLE and not _FURNITURE_WORDS.isdisjoint(words):
            return True
    return False


def blocks(page: str, in_form: bool = False) -> list[tuple[str, int, int]]:
    """The text blocks of a page outside its furniture: text, length that counts, and the number of the
    outermost marked article it lies in, or 0.  With ``in_form`` the text of forms counts, but not their fields."""
    out: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked = 0  # characters of link text in the current block
    skipped, depth = "", 0  # the furniture element that is open, and how many of its name
    article, link = 0, False
    marks = 0  # marked articles so far, without those inside others
    at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not skipped:
            out.append((text, max(len(text) - linked, 0), marks if article else 0))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if link:
                linked += m.start() - at
        at = m.end()
        if not m[3]:
            continue
        ending, tag = bool(m[2]), m[3].lower()
        if in_form and tag == "form":
            continue
        if tag in _INLINE and not (not ending and tag != "a" and _is_furniture(tag, m[4], article > 0)) and tag != skipped:
            link = not ending if tag == "a" else link
            continue
        close()
        link = False
        if skipped:
            if tag == skipped:
                again = not ending and tag in _CLOSED_BY_NEXT
                depth += -1 if ending or again else 1
            elif ending and skipped in _CLOSED_BY_NEXT and tag not in _INLINE:
                depth = 0  # its parent ends
            if depth > 0:
                continue
            skipped, depth = "", 0
            if ending:
                if tag in ("article", "main"):
                    article = max(article - 1, 0)
                continue
        if tag in _VOID:
            continue
        if not ending and _is_furniture(tag, m[4], article > 0):
            skipped, depth = tag, 1
        elif tag in ("article", "main"):
            marks += not ending and not article
            article = max(article + (-1 if ending else 1), 0)
    parts.append(page[at:])
    close()
    return out


def _densest(lengths: list[int], window: int) -> int:
    return max(sum(lengths[k:k + window]) for k in range(len(lengths)))


def stretches(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int, int]]:
    """The stretches of text between surges and dives: densest window, first block, and end."""
    out, start = [], None
    for k in range(len(lengths) + 1):
        if start is None:
            if k < len(lengths) and lengths[k]:  # surge: text enters the window
                start = k
        elif not sum(lengths[k:k + window]):  # dive: no text in the whole window
            out.append((_densest(lengths[start:k], window), start, k))
            start = None
    return out


def main_text(page: str, window: int = WINDOW) -> str:
    """The article of a page, its blocks joined by blanks; empty if there is none.

    Some pages stand in one form from top to bottom; its text counts if there is no other.
    """
    found = blocks(page) or blocks(page, in_form=True)
    groups = {mark: list(group) for mark, group in groupby(sorted(found, key=lambda b: b[2]), lambda b: b[2])}
    plain = groups.pop(0, [])
    articles = [(_densest([own for _, own, _ in group], window), group) for group in groups.values()]
    others = [(densest, plain[a:b]) for densest, a, b in stretches([own for _, own, _ in plain], window)]
    least = SURGE * max((densest for densest, _ in articles + others), default=0)
    dense = [group for densest, group in articles if densest >= least] or [group for densest, group in others if densest >= least]
    return " ".join(text for group in dense for text, own, _ in group if own)


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``main_text``; null pages are empty."""
    return map_texts(pages, keep, "main_text string", lambda: lambda texts: [(main_text(t),) for t in texts], [text_of("html")])


def page_texts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, dataset_dir, "pages"), ["page_id", "url"]).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
