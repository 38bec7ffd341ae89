"""Main text of web pages from the distribution of text over their lines."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_texts

WINDOW = 5
SURGE_CHARS = 60

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<[a-z/!?][^>]*>", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose tags leave a line going.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements that can hold others; the rest close by themselves.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table figure "
                       "fieldset dialog menu details center".split())
PAGE_PARTS = frozenset("head nav footer aside form dialog menu".split())
# Words of class, id and role names that mark a part as no part of the article.
SIDE_WORDS = frozenset("ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments consent "
                       "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
                       "pager pagination popup promo recommended related replies respond search share sidebar signup "
                       "social sponsor sponsored subscribe toolbar widget".split())
# Parts of class names that describe the page around an element.
STATE_WORDS = frozenset("closed disabled enabled has no open with without".split())


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """Lines of a page without markup: text, characters outside links, and whether in an article element.

    Text in navigation, headers, footers, sidebars, notices, adverts, forms and comments, by element
    or by the words of their class, id or role, makes no line.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain, at, link, aside = 0, 0, False, False
    open_: list[tuple[str, bool, bool]] = []  # element, left out, in an article

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, min(plain, len(text)), bool(open_) and open_[-1][2]))
        parts.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        if text and not aside and not (open_ and open_[-1][1]):
            parts.append(text)
            if not link:
                plain += len(text.strip())

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name or name in INLINE:
            if name == "a":
                link = not m["close"]
            continue
        end_line()
        if name not in CONTAINERS:  # a paragraph or the like, which the next one ends
            if name not in ("br", "wbr", "hr"):
                aside = not m["close"] and _beside(m["rest"])
            continue
        aside = False
        if m["close"]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
            continue
        if name == "body":
            open_.clear()
        left_out, inside = open_[-1][1:] if open_ else (False, False)
        left_out = (left_out or name in PAGE_PARTS or name == "header" and not inside
                    or name not in ("html", "body", "main", "article") and _beside(m["rest"]))
        open_.append((name, left_out, inside or name in ("article", "main")))
    add(page[at:])
    end_line()
    return lines


def _beside(attributes: str) -> bool:
    """Whether a class, id or role names a part beside the article.

    Names such as ``has-sidebar`` or ``comments-open`` tell what a page has, not what the element is.
    """
    for value in ATTRIBUTE.findall(attributes):
        for label in value.lower().split():
            words = set(re.split(r"[^a-z0-9]+", label))
            if words & SIDE_WORDS and not words & STATE_WORDS:
                return True
    return False


def main_text(page: str | None, window: int = WINDOW, surge_chars: int = SURGE_CHARS) -> str:
    """The article of a page: its lines from the first surge of text to the last dive.

    For each line, the characters outside links are summed over the ``window`` lines that start there
    and over those that end there. Text surges where the former first reaches ``surge_chars`` and dives
    after the latter last does, both at lines with text outside links; a page with less text than that
    uses its fullest window. If lines lie in an article element, only those are looked at, and any text
    is a surge. Character references are decoded, white space within
    a line becomes one space, and lines are joined by a line feed.
    """
    lines = lines_of(page or "")
    marked = any(inside for *_, inside in lines)
    if marked:
        lines = [x for x in lines if x[2]]
    if not lines:
        return ""
    total = np.concatenate([[0], np.cumsum([n for _, n, _ in lines])])
    places = np.arange(len(lines))
    ahead = total[np.minimum(places + window, len(lines))] - total[places]
    behind = total[places + 1] - total[np.maximum(places + 1 - window, 0)]
    least = min(1 if marked else surge_chars, ahead.max())
    if not least:  # nothing but links
        return "\n".join(text for text, *_ in lines) if marked else ""
    own = np.diff(total) > 0
    first, last = np.flatnonzero(own & (ahead >= least))[0], np.flatnonzero(own & (behind >= least))[-1]
    return "\n".join(text for text, *_ in lines[first:last + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per input row:
    ``page_id``, ``url`` and ``text``, which is empty for NULL or empty pages and for pages without
    text of their own. Whole pages are read whatever their length; repeated rows each come back.
    """
    rows = pages.select("page_id", "url", "html")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([main_text(p) for p in batch.column(2).to_pylist()], pa.string())
        return pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return map_texts(rows, "html", run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
