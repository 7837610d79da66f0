"""Lenient, linear-time HTML parser that builds a tree of element and text nodes."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from enum import IntEnum, IntFlag, auto
from typing import NamedTuple


class NodeKind(IntEnum):
    """Node type. Inline elements become nodes only if their attributes provide a hint."""

    TEXT = 0
    INLINE = auto()
    PAGE = auto()
    BOX = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FURNITURE = auto()
    FORM = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    LIST = auto()
    ITEM = auto()


class Hint(IntFlag):
    """Semantic hints inferred from an element's class, id, role and itemprop attributes."""

    FURNITURE = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()


# Block-level HTML tags, grouped by node kind.
_BLOCK_TAGS = {
    NodeKind.PAGE: "html body",
    NodeKind.BOX: "div section center details hgroup figure fieldset address",
    NodeKind.ARTICLE: "article",
    NodeKind.MAIN: "main",
    NodeKind.HEADER: "header",
    NodeKind.FURNITURE: "nav aside footer dialog menu search",
    NodeKind.FORM: "form",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary legend caption figcaption",
    NodeKind.PARAGRAPH: "p pre blockquote",
    NodeKind.LIST: "ul ol dl table thead tbody tfoot tr",
    NodeKind.ITEM: "li dt dd td th",
}
# Keywords commonly used in attributes to name page sections.
HINT_WORDS = {
    Hint.FURNITURE: """ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs
        comment commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog
        disclaimer discussion disqus foot footer gdpr legal login menu modal nav navbar navigation newsletter notice
        overlay pager pagination popup promo promotion rail recommended related replies reply respond responses search
        share sharing side sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar topnav
        trending widget widgets""".split(),
    Hint.HEADER: "head header masthead topbar".split(),
    Hint.ARTICLE: "article articlebody entry post prose story".split(),
    Hint.MAIN: "content main primary".split(),
}
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: int(hint) for hint, words in HINT_WORDS.items() for word in words
}

# Void elements, elements whose content is excluded from the text, and formatting-only elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "iframe script style textarea title".split()
}

# Open block elements that each start tag implicitly closes, in addition to <p>.
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": (*_CELL_TAGS, "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """An element or text node, listed in document order. Text nodes with the same ``line`` form one block."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    in_link: bool = False
    line: int = 0
    text: str = ""


class _OpenElement(NamedTuple):
    """An unclosed element, with the node that receives its content and the stack index of its nearest block."""

    tag: str
    node: int
    block: int
    unseen: bool
    in_link: bool


def _parse_attributes(raw_attributes: str) -> tuple[int, bool]:
    """Return an element's hint flags and whether it is hidden."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    hint_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hints = sum(
        {
            _HINT_BY_WORD.get(word.lower(), 0)
            for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", hint_text))
        }
    )
    return hints, "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, NodeKind.PAGE)]
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._line = 0
        self._gap = ""

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            element = self._open.pop()
            self._places[element.tag].pop()
            self._line += element.tag in _KIND_BY_TAG and not element.unseen

    def start(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        if tag in _VOID_TAGS or (not kind and tag != "a" and attributes.endswith("/")):
            self._line += tag in ("br", "hr") and not self._open[-1].unseen
            return
        hints, hidden_by_attribute = (
            _parse_attributes(attributes)
            if attributes and kind != NodeKind.PAGE
            else (0, False)
        )
        if tag in _FORMATTING_TAGS and not hints and not hidden_by_attribute:
            return
        while kind and self._open[self._open[-1].block].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._open[-1].block)
        if tag == "a":
            self.end(tag)
        _, node_index, block_index, is_hidden, in_link = self._open[-1]
        is_hidden = is_hidden or hidden_by_attribute or tag in _HIDDEN_TAGS
        if not is_hidden and (kind or hints):
            self.nodes.append(
                Node(
                    node_index,
                    self.nodes[node_index].depth + 1,
                    kind or NodeKind.INLINE,
                    hints,
                )
            )
            node_index = len(self.nodes) - 1
            self._line += bool(kind)
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node_index,
                len(self._open) if kind else block_index,
                is_hidden,
                in_link or tag == "a",
            )
        )

    def end(self, tag: str) -> None:
        if self._places[tag]:
            self._close_from(self._places[tag][-1])
        else:
            self._line += tag in ("p", "br")

    def text(self, raw_text: str) -> None:
        _, node_index, _, is_hidden, in_link = self._open[-1]
        if is_hidden:
            return
        text = (
            html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if not text.isspace():
            depth = self.nodes[node_index].depth + 1
            self.nodes.append(
                Node(
                    node_index,
                    depth,
                    NodeKind.TEXT,
                    0,
                    in_link,
                    self._line,
                    self._gap + text,
                )
            )
        self._gap = " " if text.isspace() else ""


def parse(page: str) -> list[Node]:
    """Parse an HTML page into its visible nodes. The first node is the root and is its own parent."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            builder.text(page[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).start()
        elif tag:
            builder.start(tag, attributes)
    if position < len(page):
        builder.text(page[position:])
    return builder.nodes
