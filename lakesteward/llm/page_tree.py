"""Parse HTML into a tree of block elements whose leaves are the visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_CELLS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"tr", *_CELLS},
    **dict.fromkeys(_CELLS, _CELLS),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An HTML element, or a ``text`` block that inherits its parent element's tag."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0
    has_controls: bool = False


def parse_page(html: str | None) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Tolerates any malformed input."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    # Drop an unterminated tag or comment, as browsers do. Reparsing it can take quadratic time.
    if not builder.rawdata.startswith("<"):
        builder.close()
    builder.end_block()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, 0, "body")]
        self._open = [0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        # Stack depth at which the current link or hidden subtree started; 0 when outside one.
        self._link_from = self._hidden_from = 0

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        is_hidden = tag in _NON_TEXT_TAGS or (
            bool(attributes) and _is_hidden(attributes)
        )
        if tag in ("input", "button", "select", "textarea"):
            self.nodes[self._open[-1]].has_controls = True
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _INLINE and not (is_hidden or self._hidden_from):
            if "href" in attributes:
                self._link_from = len(self._open)
        elif tag not in _VOID and tag not in _DOCUMENT_TAGS:
            if tag not in _INLINE and tag not in _NON_TEXT_TAGS:
                self._make_way_for(tag)
            if is_hidden and not self._hidden_from:
                self._hidden_from = len(self._open)
            names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            self.nodes.append(Node(self._open[-1], len(self._open), tag, names))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self._link_from = 0
        elif tag == "p":
            self.end_block()

    def handle_data(self, data):
        if not self._hidden_from:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._link_from else 0

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if self._parts and not self._hidden_from:
            if text := " ".join("".join(self._parts).split()):
                parent = self._open[-1]
                link_chars = min(self._link_chars, len(text))
                tag = self.nodes[parent].tag
                self.nodes.append(
                    Node(parent, len(self._open), tag, text=text, link_chars=link_chars)
                )
            self._parts, self._link_chars = [], 0

    def _make_way_for(self, tag: str) -> None:
        self.end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := self.nodes[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._close_innermost()

    def _close_innermost(self) -> str:
        self.end_block()
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_from:
            self._link_from = 0
        if len(self._open) <= self._hidden_from:
            self._hidden_from = 0
        return tag


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
