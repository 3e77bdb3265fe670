"""Main text of web pages: the contiguous part that scores highest.

A page is read as a sequence of words and tags. Words score 1; a tag scores less than 0,
the more so the more often it stands outside the main text of labelled pages. One pass
finds the run with the largest sum. Menus, headers and other elements that are never main
text do not count. Forms and parts whose names speak of something else (adverts, reader
comments and so on) are scored on their own, at less than their sum: one of them is the main
text only where it stands around the page, as a form or layout may. That is so if nothing but
stray words is left outside of it, or if it alone holds a main heading. Long comments
therefore never replace a short article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.llm.sampling import smallest_hashes

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never main text, and words that mark a part as doubtful in a class, id or
# role, unless the name says what the part has or lacks (`no-sidebar`, `comments-open`).
ASIDE_TAGS = set("head nav header footer aside button select dialog menu iframe object".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "consent disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
WHOLE_NAMES = {"header", "banner", "search", "complementary", "masthead"}
STATES = set("no not has have with without open opened closed enabled disabled free".split())
PAGE_TAGS = {"html", "body", "main"}
# Bounds of a tag's cost in words. At the upper one, a list item or link of a few words still
# counts for the text, and one of a single word against it.
LEAST_COST, MOST_COST = 0.001, 0.75
# Words outside of a part that are no text of their own, such as a link to skip the menu.
STRAY_WORDS = 3


def standing(tag: str, attributes: str) -> float:
    """What share of its score an element keeps against the text around it: 1 for ordinary
    ones, which are part of that text, and 0 for those that are never main text."""
    if tag in ASIDE_TAGS:
        return 0.0
    if tag in PAGE_TAGS:
        return 1.0
    names = [n for m in NAMES.finditer(attributes or "") for n in (m[1] or m[2] or m[3] or "").lower().split()]
    words = [set(re.split(r"[^a-z0-9]+", n)) for n in names]
    if any(n in WHOLE_NAMES or (w & ASIDE_NAMES and not w & STATES) for n, w in zip(names, words, strict=True)):
        return 0.5 if tag == "article" else 0.25
    return 0.5 if tag == "form" else 1.0


class Part:
    """A page, or an element scored on its own: its tags and texts, and the run of them with
    the largest sum so far."""

    def __init__(self, tag: str = "", share: float = 1.0, opened: int = 0):
        self.tag, self.share, self.opened = tag, share, opened
        self.pieces: list[tuple[str, str]] = []
        self.total = self.lowest = self.best = self.tags = 0.0
        self.low = self.start = self.end = 0
        self.headed = False
        self.inner: tuple[float, list[tuple[str, str]], bool] = (0.0, [], False)

    def add(self, tag: str, text: str, cost: float) -> None:
        self.tags += cost
        self.total -= cost
        if self.total < self.lowest:
            self.lowest, self.low = self.total, len(self.pieces)
        self.headed |= tag == "h1" and bool(text.strip())
        self.pieces.append((tag, text))
        self.total += len(text.split())
        if self.total - self.lowest > self.best:
            self.best, self.start, self.end = self.total - self.lowest, self.low, len(self.pieces)

    def main(self) -> tuple[float, list[tuple[str, str]], bool]:
        """Score and pieces of the best run, here or in an element that stands around the page,
        and whether there is a main heading."""
        score, _, headed = self.inner
        if score > self.best and (self.best < STRAY_WORDS or (headed and not self.headed)):
            return self.inner
        return self.best, self.pieces[self.start : self.end], self.headed

    def close(self, part: Part) -> None:
        """Take in an element that ends: its tags part the text around it."""
        score, pieces, headed = part.main()
        if score * part.share > self.inner[0]:
            self.inner = score * part.share, pieces, headed
        self.add("/" + part.tag, "", part.tags)


def main_run(page: str, cost: dict[str, float]) -> list[tuple[str, str]]:
    """The tags (`p`, `/p`) of the main text, each with the characters after it."""
    parts, count, tag, at, text = [Part()], Counter(), "", 0, []
    by_tag: dict[str, list[Part]] = {}

    def end_part() -> None:
        part = parts.pop()
        by_tag[part.tag].pop()
        parts[-1].close(part)

    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        parts[-1].add(tag, "".join(text), cost.get(tag.lstrip("/"), LEAST_COST) if tag else 0.0)
        name, text = m[3].lower(), []
        tag = m[2] + name
        if name in PAGE_TAGS:
            while len(parts) > 1:  # parts that were never closed end where the main part starts or ends
                end_part()
        elif m[2]:
            count[name] = max(0, count[name] - 1)
            while by_tag.get(name) and count[name] < by_tag[name][-1].opened:
                end_part()
        elif name not in VOID:
            count[name] += 1
            share = standing(name, m[4])
            if share < 1:
                parts.append(Part(name, share, count[name]))
                by_tag.setdefault(name, []).append(parts[-1])
    parts[-1].add(tag, "".join([*text, page[at:]]), cost.get(tag.lstrip("/"), LEAST_COST) if tag else 0.0)
    while len(parts) > 1:
        end_part()
    return parts[0].main()[1]


def extract(page: str | None, cost: dict[str, float]) -> str:
    """Main text with one line per block. Empty for null and for pages without words."""
    blocks = [[]]
    for tag, text in main_run(page or "", cost):
        if tag == "br":
            blocks[-1].append(" ")
        elif tag.lstrip("/") not in INLINE:
            blocks.append([])
        blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def marked_main(page: str) -> tuple[int, int] | None:
    """Where the page's only `article` element (or else its only `main`) has its content."""
    for tag in ("article", "main"):
        opened = [m.end() for m in re.finditer(rf"<{tag}\b[^>]*>", page, re.IGNORECASE)]
        closed = [m.start() for m in re.finditer(rf"</{tag}\s*>", page, re.IGNORECASE)]
        if len(opened) == len(closed) == 1 and opened[0] <= closed[0]:
            return opened[0], closed[0]
    return None


def tag_costs(pages: list[tuple[str, int, int]]) -> dict[str, float]:
    """Cost of each tag from pages labelled with the start and end of their main part: the
    logarithm of how many times more often it stands outside than inside, by its numbers per
    page plus 1, within bounds. It does not depend on how many pages there are."""
    inside, outside = Counter(), Counter()
    for page, start, end in pages:
        for m in TOKEN.finditer(page):
            if m[3]:
                (inside if start <= m.start() < end else outside)[m[3].lower()] += 1
    n = len(pages)
    ratio = {t: float(np.log((outside[t] + n) / (inside[t] + n))) for t in {*inside, *outside}}
    return {t: min(MOST_COST, max(LEAST_COST, r)) for t, r in ratio.items()}


def fit(pages: DataFrame, rows: int = 500) -> dict[str, float]:
    """Tag costs from the `html` of at most `rows` pages that mark their main part
    themselves, those with the smallest hashes and at most 100,000 characters."""
    marked = pages.select("html").where(F.length("html") <= 100_000).where(F.col("html").rlike("(?i)</(article|main)"))
    distinct = marked.agg(F.approx_count_distinct(F.xxhash64("html"))).first()[0]
    sample = smallest_hashes(marked, rows, distinct).toPandas()["html"]
    return tag_costs([(p, *span) for p in sample if (span := marked_main(p))])


def main_text(page: Column, cost: dict[str, float]) -> Column:
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda p: extract(p, cost))

    return run(page)
