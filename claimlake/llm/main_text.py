"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page becomes a line.  Text lengths are summed over
a sliding window of lines: the main text begins where the sums surge and ends where they dive.
Blocks whose markup says that they are menus, adverts, comments and the like count as empty
lines, unless they make up most of the page.  What lies between surge and dive shows which element is
the article; all its blocks stay, however short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments and elements whose content is no text.  A head needs no end tag, so the elements in it are named, not the head.
#: Without an end, comments, scripts and styles reach to the end of the page; of other elements only the tag goes.
UNSEEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?:script|style|noscript|template|svg|iframe|textarea|select|object)\b[^>]*/>"
    r"|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<title\b[^>]*>[^<]*+(?:(?:<(?!/?(?:title|head|body)\b)[^<]*+)*+</title\s*>)?"
    r"|<(noscript|template|svg|iframe|textarea|select|object)\b[^>]*>(?:[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>)?",
    re.I | re.S,
)
ROOMY = re.compile(r"<(?:svg|iframe|textarea|select|object)\b", re.I)
TAG = re.compile(r"(<[!/?a-zA-Z](?:[^<>\"']++|\"[^\"<>]*+\"|'[^'<>]*+'|[\"'])*+>?)")
NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HOLDERS = frozenset("article main section div body blockquote".split())
#: Open elements that the start of an element ends, and those that keep outer ones open.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = frozenset("ul ol dl table".split())
ASIDE = frozenset("nav footer aside form menu dialog button header".split())
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|banner|sidebar|side|\w*menu|nav\w*|breadcrumbs?|footer|masthead|cookies?|notices?|consent|"
    r"gdpr|popup|modal|overlay|newsletter|subscri\w*|social|shar(?:e|ing)|related|recommend\w*|promo\w*|sponsor\w*|"
    r"comments?|commentlist|respond|replies|disqus|widgets?|toolbar|pag(?:er|ination)|login|signup|search|alert",
    re.I,
)
#: Words that may stand beside those in a name; with any other, as in "no-sidebar", the name says something else.
PLACE_WORD = re.compile(
    r"site|main|page|primary|secondary|top|bottom|left|right|global|post|entry|article|bar|box|list|links?|items?|"
    r"section|area|block|wrap(?:per)?|container|inner|outer|posts|articles|readers?|users?|threads?|form|title|text|wp|slot|units?|"
    r"google|leaderboard|policy|privacy|collapse|trail|buttons?|icons?|\d*",
    re.I,
)
#: Menus and comments may well be longer than a short article.
OFTEN_LONG = re.compile(r"nav|menu|footer|comment|respond|replies|disqus", re.I)
NAMED = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())


@lru_cache(maxsize=1 << 14)
def _most(name: str) -> float:
    """The share of a page's text up to which an element of this name is no main text; 0 if the name does not say so."""
    parts = re.split(r"[\s_-]+", name)
    words = [p for p in parts if ASIDE_WORD.fullmatch(p)]
    if name.lower() not in ROLES and not (words and all(p in words or PLACE_WORD.fullmatch(p) for p in parts)):
        return 0
    return 0.9 if OFTEN_LONG.search(name) else 0.5


def _aside_share(name: str, tag: str, in_article: bool) -> float:
    """Like ``_most``, by an element's name, class, id or role."""
    if name in ASIDE and not (name == "header" and in_article):
        return 0.9 if OFTEN_LONG.search(name) else 0.5
    if name in ("article", "main", "body", "html") or " " not in tag:
        return 0
    named = [(k.lower(), a or b or c) for k, a, b, c in NAMED.findall(tag)]
    shares = [_most(n) for k, value in named for n in ([value] if k == "aria-label" else value.split())]
    return max(shares, default=0) or (0.5 if re.search(r"\shidden(?=[\s>=])", tag) else 0)


def _in_place_of(unseen: re.Match) -> str:
    """What stays of something unseen: a space for an element that takes up room on the page, else nothing."""
    return " " if ROOMY.match(unseen[0]) else ""


def lines_of(html: str) -> tuple[list[tuple[str, int]], list[int], list[bool]]:
    """The text of each block in page order, with a number for the element that holds it.

    Each stretch outside the main text is there as an empty line.  Also returns, by number, the
    element around each element and whether it is an article.
    """
    blocks: list[tuple[str, int]] = []
    text: list[str] = []
    # Of each element that holds blocks: the one around it, its text's length, up to which share of the page it is
    # no main text, and whether it is an article.
    around, sizes, shares, articles = [0], [0], [0.0], [False]
    opened, number = [("", 0)], Counter()  # open elements with the holder of their blocks, and how many by name

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            blocks.append((words, opened[-1][1]))
            sizes[opened[-1][1]] += len(words)
        text.clear()

    def end_element(names: tuple[str, ...], within: frozenset[str]) -> None:
        if not any(number[n] for n in names):
            return
        for i in range(len(opened) - 1, 0, -1):
            if opened[i][0] in names:
                number.subtract(n for n, _ in opened[i:])
                del opened[i:]
                return
            if opened[i][0] in within:
                return

    for part in TAG.split(UNSEEN.sub(_in_place_of, html)):
        match = NAME.match(part) if part.startswith("<") else None
        if match is None:
            if not part.startswith(("<!", "<?", "</")):
                text.append(part)
            continue
        closes, name = match[1] == "/", match[2].lower()
        if name in VOID or name in INLINE and not number[name] and (
            closes or part.endswith("/>") or not _aside_share(name, part, True)
        ):
            if name == "br":
                text.append(" ")
            elif name not in INLINE:
                end_block()
            continue
        end_block()
        if closes:
            end_element((name,), frozenset() if name in LISTS or name in ("tr", "td", "th") else frozenset(("td", "th")))
            continue
        if number["p"] and name not in INLINE:
            end_element(("p",), HOLDERS | LISTS)
        if name in ENDS:
            end_element(ENDS[name], LISTS)
        share = 0 if part.endswith("/>") else _aside_share(name, part, number["article"] + number["main"] > 0)
        holder = opened[-1][1]
        if share or name in HOLDERS:
            around.append(holder)
            sizes.append(0)
            shares.append(share)
            articles.append(name in ("article", "main"))
            holder = len(around) - 1
        opened.append((name, holder))
        number[name] += 1
    end_block()

    for i in range(len(around) - 1, 0, -1):
        sizes[around[i]] += sizes[i]
    asides = [0] * len(around)  # the outermost element around each that is no main text
    for i in range(1, len(around)):
        if not articles[i]:
            asides[i] = asides[around[i]] or (i if sizes[i] <= shares[i] * sizes[0] else 0)
    lines, last = [], 0
    for words, holder in blocks:
        if not asides[holder]:
            lines.append((words, holder))
        elif asides[holder] != last:
            lines.append(("", holder))
        last = asides[holder]
    return lines, around, articles


def _outer_elements(full: dict[int, int], lines: list[tuple[str, int]], around: list[int], articles: list[bool]) -> set[int]:
    """The elements that are the article, given the sizes of the ``full`` lines by number.

    These are the articles in the markup if they hold most of that text, or else the smallest
    element around all of it that is more than a single paragraph.
    """
    outermost = [0] * len(around)  # the outermost article around each element
    for i in range(1, len(around)):
        outermost[i] = outermost[around[i]] or (i if articles[i] else 0)
    marked = {j: outermost[lines[j][1]] for j in full if outermost[lines[j][1]]}
    if 2 * sum(full[j] for j in marked) >= sum(full.values()):
        return set(marked.values())
    holders = {lines[j][1] for j in full}
    while len(holders) > 1:  # an element has a higher number than the one around it
        inner = max(holders)
        holders.remove(inner)
        holders.add(around[inner])
    (outer,) = holders
    counts = [0] * len(around)
    for text, holder in lines:
        counts[holder] += bool(text)
    for i in range(len(around) - 1, 0, -1):
        counts[around[i]] += counts[i]
    while outer and counts[outer] == 1:
        outer = around[outer]
    return {outer}


def main_text(html: str | None, window: int = 3, least: int = 80) -> str:
    """The main text of a page, one line per block; empty if it has none.

    A stretch of lines belongs to the text if ``window`` neighbouring lines hold ``least``
    characters, or half of what the fullest window holds if that is less.  With it stay all
    lines of the article around such stretches and of the elements that hold them.
    """
    lines, around, articles = lines_of(html or "")
    sizes = [len(text) for text, _ in lines]
    if not any(sizes):
        return ""
    sums = [sum(sizes[i : i + window]) for i in range(len(sizes))]
    surge = min(least, max(sums) / 2)
    keep, full = set(), {}
    for i, total in enumerate(sums):
        if total < surge:
            continue
        first, last = i, min(i + window, len(lines)) - 1
        keep.update(lines[j][1] for j in range(first, last + 1) if sizes[j])
        while total - sizes[first] >= surge:  # short lines beside a long one may lie outside the article
            total -= sizes[first]
            first += 1
        while total - sizes[last] >= surge:
            total -= sizes[last]
            last -= 1
        full.update((j, sizes[j]) for j in range(first, last + 1) if sizes[j])
    outer = _outer_elements(full, lines, around, articles)
    inside = [0 in outer]
    for i in range(1, len(around)):
        inside.append(i in outer or inside[around[i]])
    return "\n".join(text for text, holder in lines if text and (inside[holder] or holder in keep))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, from its whole ``html``.

    A null page is empty, and a page without main text gives an empty text.  One row per input
    row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string"
    )
