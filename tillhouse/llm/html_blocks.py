"""Parse an HTML page into DOM leaf blocks: runs of text uninterrupted by block-level tags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Inline tags do not split a block, void tags have no content, and hidden tags do not render as page text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rb ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open tags that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_TERMS, _CELLS = ("dt", "dd"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Browsers treat marked sections as comments, but some versions of HTMLParser fail on them.
_MARKED_SECTION = re.compile(r"<!\[[^<>]*>?")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from index ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    unseen: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` and ``blocks`` are in document order, so parents precede their children."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, decoding character references and collapsing whitespace. Malformed input never raises."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("�", _MARKED_SECTION.sub("", html)))
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._page = Page([Element("html", {}, None)])
        self._open = [self._page.elements[0]]
        self._open_counts: dict[str, int] = {}
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            if tag not in _HIDDEN_TAGS:
                self._end_block()
                while self._open[-1].tag == "p" or self._open[
                    -1
                ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
            attributes, parent = dict(attrs), self._open[-1]
            hidden_by_attribute = "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            is_hidden = parent.unseen or hidden_by_attribute or tag in _HIDDEN_TAGS
            element = Element(
                tag, attributes, parent, is_hidden, len(self._page.blocks)
            )
            self._page.elements.append(element)
            self._open.append(element)
            self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_counts.get(tag):
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._texts.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def finish(self) -> Page:
        self.close()
        while len(self._open) > 1:
            self._close()
        self._end_block()
        self._open[0].end = len(self._page.blocks)
        return self._page

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        element.end = len(self._page.blocks)
        self._open_counts[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._texts and not self._open[-1].unseen:
            if text := " ".join("".join(self._texts).split()):
                self._page.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._open[-1])
                )
            self._texts, self._link_chars = [], 0
