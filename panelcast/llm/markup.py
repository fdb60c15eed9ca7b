"""Parse HTML into text blocks and an element tree, with a subtree hash for each element.

The parser is single-pass, non-recursive and tolerates any input: unclosed tags are closed with
their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh64

# Raw text elements, whose content is neither parsed as markup nor emitted as text.
RAW_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
# Void elements that split a text block.
BREAK_TAGS = frozenset({"br", "hr"})
# Inline elements whose content is not prose.
WIDGET_TAGS = frozenset(
    "button select datalist template svg canvas object audio video".split()
)
# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
TOKEN_PATTERN = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z/!?]))
    | <(?P<raw>{RAW_TAGS})(?=[\s/>]) .*? (?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Its hash covers the tags and text in its subtree, but not attributes."""

    tag: str
    attributes: str = ""
    parent: Element | None = None
    has_text: bool = False
    content: xxh64 = field(default_factory=xxh64)

    @property
    def subtree_hash(self) -> int:
        """The subtree hash as a non-negative long."""
        return self.content.intdigest() >> 1


@dataclass(slots=True)
class TextBlock:
    """Text between block boundaries, with entities decoded and whitespace collapsed."""

    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed HTML page, with ``elements`` in pre-order and text ``blocks`` in document order."""

    def __init__(self, markup: str) -> None:
        self._current = Element("body")
        self.elements, self.blocks = [self._current], []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._open_widgets = 0
        self._in_link = self._has_plain_text = False
        for text, _, slash, tag, attributes in TOKEN_PATTERN.findall(markup):
            if text:
                self._add_text(text)
            elif tag:
                self._add_tag(tag.lower(), attributes, is_end=bool(slash))
        while self._current.parent:
            self._close()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open_widgets:
            self._pieces.append(text := html.unescape(text))
            if not (self._in_link or self._has_plain_text):
                self._has_plain_text = any(map(str.isalnum, text))

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS or tag in WIDGET_TAGS:
            if is_end:
                self._end_element(tag)
            elif tag in BLOCK_TAGS or not attributes.endswith("/"):
                self._start_element(tag, attributes)

    def _start_element(self, tag: str, attributes: str) -> None:
        if tag in WIDGET_TAGS:
            self._open_widgets += 1
        else:
            self._end_block()
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        self._current = Element(tag, attributes, self._current, content=xxh64(tag))
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            tag = self._current.tag
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self) -> str:
        element = self._current
        if element.tag in WIDGET_TAGS:
            self._open_widgets -= 1
        else:
            self._end_block()
            self._in_link = False
        self._current = element.parent
        self._open_tags[element.tag] -= 1
        if element.has_text:
            self._extend_hash(element.content.digest())
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces or self._open_widgets:
            return
        if text := " ".join("".join(self._pieces).split()):
            is_link = not self._has_plain_text and any(map(str.isalnum, text))
            self.blocks.append(TextBlock(text, self._current, is_link))
            self._extend_hash(text.encode() + b"\n")
        self._pieces.clear()
        self._has_plain_text = False

    def _extend_hash(self, content: bytes) -> None:
        self._current.content.update(content)
        self._current.has_text = True
