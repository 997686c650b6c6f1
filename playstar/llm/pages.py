"""The main text of web pages.

A streaming parser turns a page into lines, one per block of text, and leaves
out what markup names as something else (menus, notices, adverts, forms,
comments, ...). Lines of an article hold much text and few tags. So each line's
ratio of text to tags is smoothed along the page, and lines above a threshold
form content regions. The regions grow to the element that holds them, which
brings back an article's headings and short paragraphs.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.texts import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold an article's text.
ASIDE = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Names in class, id or role that mark the same things.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promotion recommended "
    "related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
#: An open element of the first kind ends when one of the second kind starts beside it.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
GROUPS = frozenset("article main section div td body html".split())
SMOOTHING = np.exp(-0.5 * (np.arange(-3, 4) / 1.0) ** 2)
#: A region's element holds at least this share of all selected text.
HELD_SHARE = 0.75


def _named_aside(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether attributes mark an element as no article text, and whether as a header."""
    header = False
    for key, value in attrs:
        if key == "hidden":
            return True, header
        if key in ("class", "id", "role"):
            for name in (value or "").lower().split():
                parts = re.split(r"[-_:]+", name)
                if parts[0] not in ("has", "no", "with"):
                    if parts[0] in ASIDE_NAMES or parts[-1] in ASIDE_NAMES:
                        return True, header
                    header |= parts[-1] == "header"
    return False, header


class PageLines(HTMLParser):
    """Blocks of a page as lines, each with its tags, link characters and enclosing element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, element, left out, header
        self.counts: Counter[str] = Counter()
        self.left_out = self.headers = 0
        self.elements: list[tuple[int, str]] = [(-1, "html")]  # enclosing element, tag
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, link characters, element
        self.parts: list[str] = []
        self.tags = self.link_chars = 0
        self.link = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # unknown sections are comments, not errors

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.link_chars, self.open[-1][1] if self.open else 0))
            self.tags = 0
        self.parts, self.link_chars = [], 0

    def leave(self) -> str:
        tag, _, left_out, header = self.open.pop()
        self.counts[tag] -= 1
        self.left_out -= left_out
        self.headers -= header
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if self.counts["p"]:
                self.end_element("p")
            if tag == "body":
                while self.open:
                    self.leave()
            while self.open and tag in ENDS_AT.get(self.open[-1][0], ()):
                self.leave()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.link |= tag == "a"
        named, header = (False, False) if tag in ("html", "body", "main") else _named_aside(attrs)
        # The header of an article counts for its headings only, that of a page not at all.
        header = header or tag == "header"
        left_out = named or tag in ASIDE or (header and not self.counts["article"])
        element = self.open[-1][1] if self.open else 0
        if tag in BLOCKS:
            self.elements.append((element, tag))
            element = len(self.elements) - 1
        self.open.append((tag, element, left_out, header))
        self.counts[tag] += 1
        self.left_out += left_out
        self.headers += header

    def end_element(self, tag: str) -> None:
        """End the innermost element of this name, with all inside it; an inline one only within its block."""
        if not self.counts[tag]:
            return
        if tag not in BLOCKS and tag not in ASIDE:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                if self.open[at][0] in BLOCKS:
                    return
                at -= 1
        while self.leave() != tag:
            pass

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self.link &= tag != "a"
        self.end_element(tag)

    def handle_data(self, data: str) -> None:
        if self.left_out or (self.headers and not any(self.counts[h] for h in HEADINGS)):
            return
        self.parts.append(data)
        if self.link:
            self.link_chars += len(data)


def content_regions(chars: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to a content region: smoothed text-to-tag ratios above their standard deviation."""
    ratio = chars / np.maximum(tags, 1)
    near = len(SMOOTHING) // 2
    smooth = np.convolve(np.pad(ratio, near, mode="edge"), SMOOTHING / SMOOTHING.sum(), mode="valid")
    return smooth >= min(smooth.std(), smooth.max())


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, an empty line between them; empty if there is none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    chars, tags, link_chars = (np.array(x, float) for x in ([len(t) for t, *_ in page.lines], [x[1] for x in page.lines], [x[2] for x in page.lines]))
    selected = content_regions(chars, tags)
    held = np.zeros(len(page.elements))
    np.add.at(held, [x[3] for x in page.lines], chars * selected)
    for i in range(len(held) - 1, 0, -1):  # an element comes after the one that encloses it
        held[page.elements[i][0]] += held[i]
    home = max(i for i in range(len(held)) if held[i] >= HELD_SHARE * held[0] and page.elements[i][1] in GROUPS)
    around = [home]
    while page.elements[around[-1]][0] >= 0:
        around.append(page.elements[around[-1]][0])
    marked = [i for tag in ("article", "main") for i in around if page.elements[i][1] == tag]
    home, article = marked[0] if marked else home, bool(marked)
    inside = np.zeros(len(held), bool)
    inside[home] = True
    for i in range(home + 1, len(held)):
        inside[i] = inside[page.elements[i][0]]
    within = inside[[x[3] for x in page.lines]]
    title = np.append(within[1:], False) & ~within & [page.elements[x[3]][1] in ("h1", "h2") for x in page.lines]
    # Outside a marked article, lines that are mostly links are lists of other pages.
    kept = selected | article | (link_chars * 2 < chars)
    return "\n\n".join(x[0] for x, k in zip(page.lines, title | (within & kept), strict=True) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of pages(page_id, url, html, ...).

    White space within a block becomes one space and character references are
    decoded. A NULL or empty page, or one without an article, has an empty
    text. Repeated rows stay repeated and other columns are left out.
    """
    rows = pages.select("page_id", "url", F.col("html").alias("text"))

    def texts(pages_html: list[bytes | None]) -> dict:
        found = [main_text((h or b"").decode()) for h in pages_html]
        return {"text": found, "n_chars": [len(t) for t in found]}

    return map_texts(rows, ["page_id", "url"], texts, "text string, n_chars long")
