"""The main text of web pages, without menus, notices, adverts, comments and other things around it.

A page is read once, as a stream of parser events. They give its lines: the
texts between two block-level tags, each with the number of tags inside it.
Articles have long lines with few tags, menus short ones with many. That ratio,
smoothed over neighbouring lines, marks the dense lines; the region that holds
them is the article, and everything in it belongs to the text, short lines too.
Parts that their tag or name declares as something else never count.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_rows

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line; all others begin and end lines.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img ins kbd label link map mark
    meta nobr q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold main text.
ASIDE = frozenset("""aside audio button canvas datalist dialog footer form head iframe menu nav noscript object
    script select style svg template textarea title video""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in the class or id of things around the text ...
NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs consent cookie cookies
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted
    promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: ... and of what readers wrote below it.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
#: Names such as "with-sidebar" tell what stands beside an element.
BESIDE = re.compile(r"\b(has|no|with|without)[-_]\S*")
#: The start of a tag.
UNFINISHED = re.compile("<[a-zA-Z/!?]")
#: Elements that declare main text.
ARTICLES = frozenset(["article", "main"])
#: Elements that cannot stand inside a paragraph, so their start ends it.
PARAGRAPH_ENDS = frozenset("""address article aside blockquote center details div dl fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
#: Elements that end an open one of their own kind.
ITEMS = frozenset("dd dt li option td th tr".split())
#: Width of the smoothing, in lines.
SIGMA = 1.0
#: How much of the dense text the main region holds at least.
SHARE = 0.9


@dataclass(slots=True)
class Region:
    """An element that can hold lines. Its place in the page's list is above that of the element around it."""

    tag: str
    outer: int
    #: The outermost article or main element around it, or -1.
    article: int
    #: Whether it declares itself as something else than main text, or only its name suggests so.
    aside: bool
    named: bool = False
    #: Whether it is or holds an article or its title, and so is no advert whatever its name.
    titled: bool = False


@dataclass(slots=True)
class Line:
    """Text between two block-level tags, with the tags inside it and the characters that are links."""

    region: int
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    text: str = ""


class PageLines(HTMLParser):
    """Collects the regions and lines of a page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.regions = [Region("", 0, -1, False)]
        self.at = 0
        self.open_tags: Counter[str] = Counter()
        self.in_link = False
        self.lines: list[Line] = []
        self.line: Line | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            self.in_link |= tag == "a"
            if self.line:
                self.line.tags += 1
            return
        self.line, self.in_link = None, False
        if tag in PARAGRAPH_ENDS and self.open_tags["p"]:
            self.close_region("p")
        if tag in ITEMS and self.regions[self.at].tag == tag:
            self.close_region(tag)
        if tag not in VOID:
            self.open_region(tag, {name: value or "" for name, value in attrs})

    def open_region(self, tag: str, attributes: dict[str, str]) -> None:
        outer = self.regions[self.at]
        own = Region(tag, self.at, outer.article, outer.aside or tag in ASIDE or (tag == "header" and outer.article < 0))
        if attributes:
            self.judge(own, attributes)
        own.titled = not own.aside and (tag in ARTICLES or tag == "h1")
        self.regions.append(own)
        self.at = len(self.regions) - 1
        if tag in ARTICLES and not own.aside and own.article < 0:
            own.article = self.at
        self.open_tags[tag] += 1

    @staticmethod
    def judge(own: Region, attributes: dict[str, str]) -> None:
        """Tell from its attributes whether an element is something else than main text."""
        names = BESIDE.sub("", f"{attributes.get('class', '')} {attributes.get('id', '')}")
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))
        if own.tag in ARTICLES:
            own.aside |= bool(set(names.lower().split()) & COMMENTS)
        elif own.tag not in ("html", "body"):
            own.aside |= bool(words & COMMENTS)
            own.named = bool(words & NAMES)
        own.aside |= ("hidden" in attributes or attributes.get("role", "").lower() in ROLES
                      or "display:none" in attributes.get("style", "").replace(" ", "").lower())

    def close_region(self, tag: str) -> None:
        """Close the innermost open element called ``tag`` and all inside it."""
        closed = ""
        while closed != tag:
            closed = self.regions[self.at].tag
            self.at = self.regions[self.at].outer
            self.open_tags[closed] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        self.line, self.in_link = None, False
        if self.open_tags[tag] > 0:
            self.close_region(tag)

    def handle_data(self, data: str) -> None:
        if self.regions[self.at].aside:
            return
        if self.line is None:
            self.line = Line(self.at, tags=1)
            self.lines.append(self.line)
        self.line.parts.append(data)
        if self.in_link:
            self.line.linked += len("".join(data.split()))


def dense(lines: list[Line]) -> np.ndarray:
    """Marks the lines whose smoothed ratio of text to tags reaches its standard deviation over the page."""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, "edge"), weights / weights.sum(), "valid")
    return smooth >= smooth.std()


def main_text(html: str | None) -> str:
    """The article's lines in page order, one below the other; white space inside a line is one space.

    Null and empty pages, and pages without an article, give an empty text.
    A list or table cell is a line of its own; a line break inside a paragraph is white space.
    """
    page = PageLines()
    page.feed(html or "")
    if UNFINISHED.match(page.rawdata):
        # The page ends inside a tag or comment, for whose end the parser still waits.
        page.rawdata = ""
    page.close()
    regions = page.regions
    for region in reversed(regions):
        regions[region.outer].titled |= region.titled
    for region in regions[1:]:
        region.named = region.named and not region.titled or regions[region.outer].named
    for line in page.lines:
        line.text = " ".join("".join(line.parts).split())
    lines = [line for line in page.lines if line.text and not regions[line.region].named]
    # A declared article is trusted; elsewhere all lines compete.
    lines = [line for line in lines if regions[line.region].article >= 0] or lines
    if not lines:
        return ""
    held = [0] * len(regions)
    for line, marked in zip(lines, dense(lines)):
        held[line.region] += len(line.text) * int(marked)
    for at in range(len(regions) - 1, 0, -1):
        held[regions[at].outer] += held[at]
    # Elements that hold so much lie inside each other, so the last one is the innermost.
    innermost = max(at for at, size in enumerate(held) if size >= SHARE * held[0])
    declared = regions[innermost].article
    chosen = declared if declared >= 0 else innermost
    inside = [at == chosen for at in range(len(regions))]
    for at in range(1, len(regions)):
        inside[at] |= inside[regions[at].outer]
    first = next(at for at, line in enumerate(lines) if inside[line.region])
    titles = [at for at, line in enumerate(lines[:first]) if regions[line.region].tag == "h1"][-1:]
    text = [lines[at] for at in titles] + [line for line in lines[first:] if inside[line.region]]
    if declared < 0:
        text = without_menus(text)
    return "\n".join(line.text for line in text)


def without_menus(lines: list[Line]) -> list[Line]:
    """Lines made of links alone before the first and after the last other line are menus."""
    own = [at for at, line in enumerate(lines) if line.linked < len(line.text.replace(" ", "")) * SHARE]
    return lines[own[0]:own[-1] + 1] if own else []


def extracted(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every whole page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its code points, a
    row per row: repeated pages are repeated, null ids and addresses stay null.
    Other columns are left out. Pages do not depend on each other, so the work
    is spread as Spark has split the table, and nothing is shuffled.
    """
    def run(rows):
        for page_id, url, html in rows:
            text = main_text(html)
            yield page_id, url, text, len(text)

    return map_rows(pages.select(F.col(id_column).cast("long"), url_column, html_column), run,
                    {"page_id": "long", "url": "string", "text": "string", "n_chars": "long"}, batch_rows=200)
