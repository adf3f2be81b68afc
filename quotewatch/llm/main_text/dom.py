"""Parse HTML pages into simplified DOM trees of block elements and text blocks."""

import re
from collections import defaultdict
from typing import NamedTuple

from quotewatch.llm.markup import (
    BLOCK_TAGS,
    RAW_TAGS,
    VOID_TAGS,
    parse_attributes,
    decode_entities,
    collapse_white_space,
    tokenise_html,
)

ROOT, TEXT = "#root", "#text"

# On training pages, ``data-main="1"`` labels an element's text as main text; ``"0"`` on a descendant overrides it.
LABEL_ATTRIBUTE = "data-main"

# Keywords in class, id and role attributes, grouped by the section type they suggest. Each group is one node feature.
HINT_WORDS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toolbar topbar",
    "header": "brand hdr head header logo masthead",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising banner promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "cmt comment comments discussion feedback replies reply respond responses thread",
    "extra": "byline meta more popular recommended related share sharing social tags teaser trending",
}
HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
CONTENT_BIT = HINT_BITS["content"]
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

INVISIBLE_TAGS = frozenset(
    {"audio", "canvas", "datalist", "object", "svg", "template", "video"}
)
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
CONTROL_TAGS = frozenset({"button", "label", "option", "select"})
UNTRACKED_TAGS = VOID_TAGS | {"", "html", "head", "body", *RAW_TAGS}

# Elements with optional end tags: start tag -> (open tags it implicitly closes, containers that limit the scope).
IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
}


class Node(NamedTuple):
    """A block element or a leaf text block. All fields except ``label`` are used to build model features."""

    parent: int
    tag: str
    hints: int = 0
    class_name: str = ""
    text: str = ""
    link_share: float = 0.0
    n_tags: int = 1
    label: bool = False


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state inherited by its text."""

    tag: str
    block: int
    in_link: bool = False
    invisible: bool = False
    inline_hints: int = 0
    label: bool = False


class DomForest:
    """The nodes of a batch of pages in document order. Each page starts with a root node whose parent is -1."""

    def __init__(self, pages: list[str]):
        self.nodes: list[Node] = []
        self.roots: list[int] = []
        self._described: dict[str, tuple[int, str, bool, str | None]] = {}
        for html in pages:
            self._read(html)

    def _read(self, html: str) -> None:
        self.roots.append(len(self.nodes))
        self._stack, self._depths = [_OpenElement(ROOT, len(self.nodes))], defaultdict(
            list
        )
        self._pieces: list[tuple[str, _OpenElement]] = []
        self.nodes.append(Node(-1, ROOT))
        for text, tag, raw_attrs in tokenise_html(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if (text or tag == "br") and not self._stack[-1].invisible:
                self._pieces.append(
                    (decode_entities(text) + " " * (tag == "br"), self._stack[-1])
                )
            if tag.startswith("/"):
                self._close(tag[1:])
            elif tag not in UNTRACKED_TAGS:
                self._open(tag, raw_attrs)
            elif tag == "hr":
                self._end_text()
        self._end_text()

    def _open(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in BLOCK_TAGS or (
            "-" in tag and self.nodes[self._stack[-1].block].tag != "p"
        )
        if is_block:
            self._end_text()
            self._close_implied(tag)
        if raw_attrs.endswith(("'/", '"/', " /")) or raw_attrs == "/":
            return
        hints, class_name, invisible, label = self._describe(raw_attrs)
        parent = self._stack[-1]
        if is_block:
            self.nodes.append(Node(parent.block, tag, hints, class_name))
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                len(self.nodes) - 1 if is_block else parent.block,
                parent.in_link or (tag == "a" and "href" in raw_attrs.lower()),
                parent.invisible or invisible or tag in INVISIBLE_TAGS,
                0 if is_block else parent.inline_hints | hints,
                parent.label if label is None else label == "1",
            )
        )

    def _describe(self, raw_attrs: str) -> tuple[int, str, bool, str | None]:
        """Parse and cache the hint bitmask, class name, invisible flag and training label from a tag's attributes."""
        if raw_attrs not in self._described:
            attrs, hints = parse_attributes(raw_attrs), 0
            for word in NAME_WORD.findall(
                " ".join(attrs.get(name, "") for name in NAMING_ATTRIBUTES)
            ):
                hints |= HINT_BITS.get(word.lower(), 0)
            invisible = "hidden" in attrs or bool(
                INVISIBLE_STYLE.search(attrs.get("style", ""))
            )
            self._described[raw_attrs] = (
                hints,
                attrs.get("class", ""),
                invisible,
                attrs.get(LABEL_ATTRIBUTE),
            )
        return self._described[raw_attrs]

    def _nearest(self, tags: tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close_implied(self, tag: str) -> None:
        if self.nodes[self._stack[-1].block].tag == "p" and tag not in CONTROL_TAGS:
            self._pop_to(self._depths["p"][-1])
        if tag in IMPLIED_ENDS:
            sibling_depth, container_depth = map(self._nearest, IMPLIED_ENDS[tag])
            if sibling_depth > container_depth:
                self._pop_to(sibling_depth)

    def _close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block element."""
        depth = depths[-1] if (depths := self._depths[tag]) else 0
        is_block = tag in BLOCK_TAGS or (
            depth and self._stack[depth].block != self._stack[depth - 1].block
        )
        if is_block:
            self._end_text()
        if depth and (is_block or self._stack[depth].block == self._stack[-1].block):
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_text(self) -> None:
        """Flush the text buffered since the last block boundary to a node, keeping hints that apply to all of it."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := collapse_white_space([fragment for fragment, _ in fragments]):
            hints = -1
            n_chars = 0
            n_link_chars = 0
            label = False
            for fragment, element in fragments:
                if not fragment.isspace():
                    hints = hints & element.inline_hints
                    label = label or element.label
                    n_chars = n_chars + len(fragment)
                    n_link_chars = n_link_chars + len(fragment) * element.in_link
            node = Node(
                self._stack[-1].block,
                TEXT,
                hints,
                "",
                text,
                n_link_chars / n_chars,
                len(fragments) - 1,
                label,
            )
            self.nodes.append(node)
