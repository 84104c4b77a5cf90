"""Parse HTML pages into trees of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from cohortloom.llm.dom_names import ARIA_HIDDEN_TOKEN

# Elements that start a new text block. Custom elements (tag names containing a hyphen) also start one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Void elements, elements whose content is not body text, and form controls.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop", "aria-label"})
PAGE, TEXT = "#page", "#text"

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Nodes(NamedTuple):
    """Columnar DOM nodes of one or more pages, in document order.

    The subtree of node ``i`` is the index range ``[i, end[i])``, and a page's root is its own parent.
    ``names`` holds the space-separated values of the :data:`NAMING_ATTRIBUTES`. A text block inherits
    the names of its inline elements if they are the same across the whole block.
    """

    tag: list[str]
    names: list[str]
    text: list[str]
    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    end: np.ndarray


_CONTROLS = Nodes._fields.index("controls")
_END = Nodes._fields.index("end")


def _is_block(tag: str) -> bool:
    return tag in BLOCK_TAGS or "-" in tag


def _join_naming_attributes(attrs: list[tuple[str, str | None]]) -> str:
    names = [value for key, value in attrs if value and key in NAMING_ATTRIBUTES]
    return " ".join(names + [ARIA_HIDDEN_TOKEN] * (("aria-hidden", "true") in attrs))


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_read: bool
    inline_names: str = ""


class _TreeBuilder(HTMLParser):
    """HTML parser that appends one row per node, ignoring unmatched end tags and inferring missing ones."""

    def __init__(self, rows: list[list], page: int):
        super().__init__(convert_charrefs=True)
        self.rows, self.page = rows, page
        self.stack = [_OpenElement(PAGE, len(rows), True)]
        self.places: dict[str, list[int]] = defaultdict(list, {PAGE: [0]})
        self.parts: list[str] = []
        self.inline_names: set[str] = set()
        self.link_chars = 0
        rows.append([PAGE, "", "", page, len(rows), 0, 0, 0, 0])
        self.depth = 1

    def _add(self, tag: str, names: str, text: str, link_chars: int) -> int:
        node = len(self.rows)
        self.rows.append(
            [
                tag,
                names,
                text,
                self.page,
                self.stack[-1].node,
                self.depth,
                link_chars,
                0,
                node + 1,
            ]
        )
        return node

    def _end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                names = self.inline_names.pop() if len(self.inline_names) == 1 else ""
                self._add(TEXT, names, text, min(self.link_chars, len(text)))
            self.parts, self.inline_names, self.link_chars = [], set(), 0

    def _close(self, tag: str) -> None:
        while True:
            top = self.stack[-1]
            if len(self.stack) == 1 or top.node != self.stack[-2].node:
                self._end_block()
                self.rows[top.node][_END] = len(self.rows)
                self.depth -= 1
            del self.places[self.stack.pop().tag][-1:]
            if top.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CONTROL_TAGS:
            self.rows[self.stack[-1].node][_CONTROLS] += 1
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and self.stack[-1].is_read:
                self._end_block()
            return
        while tag in BLOCK_TAGS and (
            block_tag := self.rows[self.stack[-1].node][0]
        ) in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            if not self.stack[-1].is_read and self.stack[-1].tag != block_tag:
                break
            self._close(block_tag)
        _, node, parent_is_read, inline_names = self.stack[-1]
        is_hidden = any(
            key == "hidden"
            or key == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
            for key, value in attrs
        )
        if parent_is_read and _is_block(tag):
            self._end_block()
            node = self._add(tag, _join_naming_attributes(attrs), "", 0)
            inline_names = ""
            self.depth += 1
        elif attrs and not inline_names:
            inline_names = _join_naming_attributes(attrs)
        self.places[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(
                tag,
                node,
                parent_is_read and not is_hidden and tag not in SKIPPED_TAGS,
                inline_names,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self.places[tag]:
            return
        open_element = self.stack[self.places[tag][-1]]
        if _is_block(tag) or open_element.node == self.stack[-1].node:
            self._close(tag)
        else:
            # Misnested tags: closing an inline element inside a later block leaves that block open.
            self.stack[self.places[tag].pop()] = open_element._replace(tag="")

    def handle_data(self, data: str) -> None:
        if self.stack[-1].is_read:
            self.parts.append(data)
            if not data.isspace():
                self.inline_names.add(self.stack[-1].inline_names)
            if self.places["a"] or self.places["label"]:
                self.link_chars += len(data.strip())

    def read(self, html: str) -> None:
        # HTMLParser raises on unknown marked sections, whereas browsers skip them.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        self._close(PAGE)


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse one or more HTML pages, decoding character references and collapsing whitespace in each block."""
    rows: list[list] = []
    for page, html in enumerate(pages):
        _TreeBuilder(rows, page).read(html)
    tags, names, texts, *numeric_columns = map(list, zip(*rows))
    return Nodes(tags, names, texts, *map(np.array, numeric_columns))
