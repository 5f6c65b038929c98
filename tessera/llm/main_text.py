"""Main text of web pages by composite text density.

A page becomes a tree of elements. Menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments are recognised by element or by words in
their class, id or role, and left out. An element so recognised that holds the page's
article, its headline or most of its unlinked text only wraps the page, and stays. For
every other element the composite density
relates its characters to its tags and to the share of linked text; an element's density
sum adds up its children. The element with the largest sum is the article's core; other
elements count as main text if their density reaches the lowest one on the path from
that core up to the body.

Odd input: null, empty and textless pages give an empty text. Unclosed and misnested tags
are closed as browsers do for paragraphs, list items and table cells. Repeated rows are
read row by row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^=>]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?)*+)>"
    r"|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_BOILERPLATE = frozenset("nav footer aside form button dialog menu head object canvas audio video".split())
# However long, these are main text only if they hold an article or the headline.
_NEVER_MAIN = _BOILERPLATE - {"form", "head"} | {"header"}
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices popup modal overlay newsletter subscribe signup login nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar aside related recommended share sharing social comment comments "
    "disqus respond replies pagination pager skip complementary contentinfo search toolbar widget".split())
# Readers may write more than the article they write about.
_COMMENT_WORDS = frozenset("comment comments disqus respond replies".split())
# An opening tag ends an open element of these kinds, as browsers read it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("html body table article section div main ul ol dl td th".split())


class Element:
    """One element with the text statistics of everything below it."""

    __slots__ = ("tag", "parent", "linked", "marks", "left_out", "plain", "chars", "tags", "link_chars", "link_tags",
                 "density", "total")

    def __init__(self, tag: str, parent: Element | None, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.marks, self.left_out = tag, parent, marks, False
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.plain = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _marks(tag: str, attributes: str, parent: Element) -> frozenset[str]:
    """What speaks for leaving an element out: its tag, or words of its class, id or role."""
    if tag in _BOILERPLATE or (tag == "header" and not _inside(parent, "article", "main")):
        return frozenset((tag,))
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return frozenset()
    inside = _inside(parent, "article", "main")
    words: set[str] = set()
    names = [(name.lower(), re.split(r"[^a-z]+", "".join(value).lower())) for name, *value in _NAMES.findall(attributes)]
    section = tag != "div" or any(name == "class" and "section" in value for name, value in names)
    for name, value in names:
        found = _BOILERPLATE_WORDS.intersection(value)
        # Site generators name sections, headings and paragraphs of an article by their text.
        if name != "id" or not inside or not section or len(found) > 1 or (
                tag in ("div", "section") and _COMMENT_WORDS.issuperset(filter(None, value))):
            words |= found
    return frozenset(words - {"header"} if inside else words)


def _upwards(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _inside(element: Element, *tags: str) -> bool:
    return any(e.tag in tags for e in _upwards(element))


def parse_page(html: str) -> tuple[list[Element], list[tuple[Element, str] | None]]:
    """Elements in page order, and text pieces with their element; None ends a block."""
    here = Element("body", None)
    elements, pieces = [here], []

    def text(part: str) -> None:
        if part:
            pieces.append((here, unescape(part) if "&" in part else part))

    def end(tags: set[str]) -> None:
        nonlocal here
        element = here
        while element.parent is not None and element.tag not in tags:
            if element.tag in _SCOPES:
                return
            element = element.parent
        if element.parent is not None:
            here = element.parent

    at = 0
    for token in _TOKEN.finditer(html):
        text(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            pieces.append(None)
        if tag in ("html", "body"):
            continue
        if token["close"]:
            element = here
            while element.parent is not None and element.tag != tag:
                element = element.parent
            if element.parent is not None:
                here = element.parent
            continue
        if tag == "br":
            text(" ")
        elif tag not in _INLINE:
            end({"p", *_ENDS.get(tag, ())})
            end(_ENDS.get(tag, set()))
        new = Element(tag, here, _marks(tag, token["more"], here))
        elements.append(new)
        if tag not in _VOID and not token["more"].endswith("/"):
            here = new
    text(html[at:])
    return elements, pieces


def _leave_out(elements: list[Element], pieces: list[tuple[Element, str] | None]) -> None:
    """Leave out marked elements with all below them, unless they wrap the page's main part."""
    for piece in pieces:
        if piece and not piece[0].linked:
            piece[0].plain += len(piece[1].strip())
    for element in reversed(elements):
        if element.parent is not None and _COMMENT_WORDS.isdisjoint(element.marks):
            element.parent.plain += element.plain
    page = elements[0].plain
    # A teaser in a sidebar can be an article, too; the page's own is no small part of it.
    own = [max(found, key=lambda e: e.plain) for tag in ("main", "article")
           if (found := [e for e in elements if e.tag == tag and e.plain and 10 * e.plain >= page])]
    below = {id(own[-1])} if own else set()
    for element in elements:
        if id(element.parent) in below:
            below.add(id(element))
    headlines = [e for e in elements if e.tag == "h1"]
    headlines = [e for e in headlines if id(e) in below] or headlines
    wrappers = {id(above) for element in own + headlines[:1] for above in _upwards(element)}
    open_article = any(not any(above.marks for above in _upwards(element)) for element in own)
    for element in elements[1:]:
        if element.marks and id(element) not in wrappers:
            rest = page if _COMMENT_WORDS.isdisjoint(element.marks) else 18 * page
            element.left_out = open_article or element.tag in _NEVER_MAIN or 2 * element.plain <= rest
        element.left_out |= element.parent.left_out


def _measure(elements: list[Element], pieces: list[tuple[Element, str] | None]) -> None:
    """Fill in the statistics, from the last element up to the body."""
    for piece in pieces:
        if piece and not piece[0].left_out:
            piece[0].chars += len(piece[1].strip())
    for element in reversed(elements):
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        parent = element.parent
        if parent is not None and not element.left_out:
            parent.chars += element.chars
            parent.tags += element.tags + 1
            parent.link_chars += element.link_chars
            parent.link_tags += element.link_tags
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for element in elements:
        if element.chars and not element.left_out:
            plain = element.chars - element.link_chars
            base = math.log(element.chars / max(plain, 1) * element.link_chars + linked * element.chars + math.e)
            odds = element.chars / max(element.link_chars, 1) * max(element.tags, 1) / max(element.link_tags, 1)
            element.density = element.chars / max(element.tags, 1) * math.log(max(odds, 1.0001)) / max(math.log(base + 1.72), 1e-9)
            if element.parent is not None:
                element.parent.total += element.density


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order, one per line."""
    if not html:
        return ""
    elements, pieces = parse_page(html)
    _leave_out(elements, pieces)
    _measure(elements, pieces)
    core = max(elements, key=lambda e: e.total)
    path, element = [], core
    while element is not None:
        path.append(element)
        element = element.parent
    threshold = min(e.density for e in path)
    # The core's bounds are those of the article that holds it.
    core = next((e for e in path if e.tag in ("article", "main")), core)
    chosen: dict[int, bool] = {}
    for element in elements:  # parents come first
        above = element.parent is not None and chosen[id(element.parent)]
        dense = element.density >= threshold and element.parent is not None and core.tag not in ("article", "main")
        chosen[id(element)] = element is core or above or dense
    blocks, block = [], []
    for piece in [*pieces, None]:
        if piece is None:
            if joined := " ".join("".join(block).split()):
                blocks.append(joined)
            block = []
        elif chosen[id(piece[0])] and not piece[0].left_out:
            block.append(piece[1])
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``."""

    def extract(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())],
                names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
