"""Main text of web pages by the distribution of text over line blocks.

A page is cut at block-level tags into lines of plain text. Sums of text length over a
sliding window of lines surge where the article begins and dive where it ends; what lies
between is kept. Parts that HTML itself marks as something else (menus, forms, scripts)
are emptied before the lengths are summed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

#: A tag ends before the next one at the latest, so that broken ones are read only once.
TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^<>]*+>", re.S)
#: Elements whose content is code and runs up to their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
#: Elements that seldom hold the article. ``head`` is none: it has only raw and void elements, and all else ends it.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog"}
#: Elements around the whole page, whatever their names say.
PAGE = {"html", "head", "body"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A new one ends the one before it.
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that hold running text, however short.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
#: Whole names in an id, class or role of something other than the article. Names of a state, such as has-sidebar, are none.
OTHER = re.compile(
    r"(?:(?:site|page|main|top|left|right|bottom|primary|secondary|global|mobile)[-_]?)?(?:nav|navbar|navigation|menu|menubar|sidebar|header|footer|banner)"
    r"|(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|newsletter|subscribe|comments?|replies|related|share|sharing|social|breadcrumbs?|sidebar|footer|nav|menu)"
    r"(?:[-_](?:notice|consent|banner|bar|box|popup|modal|links?|buttons?|icons?|posts|articles|stories|list|items?|section|area|form|widget|slot|unit|menu))*"
    r"|notice|popup|modal|side|widget",
    re.I,
)
SPACE = re.compile(r"\s+")


def _named_other(attributes: str) -> bool:
    """Does a whole id, class or role say that an element is not the article?"""
    if "=" not in attributes:
        return False
    names = (m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes) if m[1].lower() in ("id", "class", "role"))
    return any(OTHER.fullmatch(name) for value in names for name in value.split())


def lines(page: str) -> list[tuple[str, bool, bool, bool]]:
    """``(text, marked, aside, prose)`` of each block; ``marked``: inside ``article`` or ``main``.

    What surrounds the outermost ``article`` or ``main`` with text is not aside, whatever its
    name. One that lies deeper in other parts, such as a reader's comment, is aside.
    """
    found: list[tuple[str, str, int | None, int]] = []
    text: list[str] = []
    # Name, parts around the innermost article or main, parts around the content.
    open_tags: list[tuple[str, int | None, int]] = []
    is_open: Counter[str] = Counter()
    at = 0

    def close() -> None:
        line = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            found.append((line, *(open_tags[-1] if open_tags else ("", None, 0))))

    while tag := TAG.search(page, at):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            if name in ("br", "img"):
                text.append(" ")
            continue
        close()
        if tag[1]:
            ended = not is_open[name]
            while not ended:
                last = open_tags.pop()[0]
                is_open[last] -= 1
                ended = last == name
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            # A paragraph ends where any other block begins.
            if open_tags and (open_tags[-1][0] == "p" or name in ITEMS and open_tags[-1][0] == name):
                is_open[open_tags.pop()[0]] -= 1
            around, depth = open_tags[-1][1:] if open_tags else (None, 0)
            if name in ("article", "main"):
                around = depth
            open_tags.append((name, around, depth + (name in ASIDE or name not in PAGE and _named_other(tag[3]))))
            is_open[name] += 1
    text.append(page[at:])
    close()
    least = min((depth for _, _, around, depth in found if around == depth), default=0)
    return [(line, around is not None, depth > 0 if around is None else not around == depth == least, name in PROSE)
            for line, name, around, depth in found]


def main_text(page: str | None, window: int = 3, surge: int = 60) -> str:
    """The blocks between the first surge and the last dive, joined by empty lines.

    ``surge`` is the text length that a window of lines must exceed to belong to the
    article. Running text is enough for a surge, however short: paragraphs and headings, and
    all that the page marks as its article. Lines of other parts (menus, adverts) have no
    length; where a page marks its article, neither do lines outside it. Between the two
    points nothing else is left out. A page without a surge is kept from its first line to its last.
    """
    found = lines(page or "")
    marked = any(m and not a for _, m, a, _ in found)
    size = np.array([0 if a or marked and not m else len(t) + (m or prose) * surge for t, m, a, prose in found], int)
    if not size.any():
        return ""
    sums = np.convolve(size, np.ones(window, int))  # sums[i]: the window that ends with line i
    starts = np.flatnonzero((sums[window - 1 :] > surge) & (size > 0))
    ends = np.flatnonzero((sums[: len(size)] > surge) & (size > 0))
    first, last = (starts[0], ends[-1]) if len(starts) and len(ends) else (0, len(size) - 1)
    return "\n\n".join(found[i][0] for i in range(first, last + 1) if size[i])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Main text of each page, with its length in characters.

    Null or empty pages give an empty text, repeated rows each their own, and an empty table no rows.
    """
    schema = schema_with(pages.select(key, url), "text string, n_chars long")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("_html")]
            batch["text"], batch["n_chars"] = texts, [len(t) for t in texts]
            yield batch

    return pages.select(key, url, F.col(source).alias("_html")).mapInPandas(extract, schema)
