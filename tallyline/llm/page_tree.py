"""A lenient HTML parser that builds a tree of block elements, even from malformed markup."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from tallyline.llm.page_names import BOILERPLATE_WORDS, telling_words

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which end the current line of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements have no end tag; ignored elements have content that is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Matches a tag, comment or declaration without backtracking. Unterminated markup extends to the
# end of the input.
_MARKUP_RE = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric entities are truncated to eight digits, already beyond the Unicode range, to stay within
# Python's integer string conversion limit.
_NUMERIC_ENTITY_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element or, if ``tag`` is empty, a line of ``text`` with inline markup removed."""

    parent: "Node | None"
    tag: str = ""
    classes: str = ""
    words: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    tags: int = 0
    children: list["Node"] = field(default_factory=list)

    @property
    def kind(self) -> tuple[str, str]:
        """The ``(tag, classes)`` key shared by elements generated from the same template."""
        return self.tag, self.classes


def collect_subtree_nodes(nodes: list[Node], roots: Iterable[Node]) -> set[Node]:
    """Return the roots and their descendants in ``nodes``, which must be in document order."""
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def find_declared_content(nodes: list[Node]) -> set[Node]:
    """Return all ``article`` and ``main`` elements and their descendants."""
    return collect_subtree_nodes(
        nodes, (node for node in nodes if node.tag in ("article", "main"))
    )


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Counts are set only on text nodes."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag in _IGNORED_TAGS and markup["rest"].endswith("/"):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        elif tag:
            attributes = _ATTRIBUTE_RE.findall(markup["rest"])
            builder.start(
                tag, {name.lower(): value.strip("\"'") for name, value in attributes}
            )
    builder.add_text(html[pos:])
    builder.end_line()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    in_link: bool
    is_unseen: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(None, "body")]
        self._open = [_OpenElement("body", self.nodes[0], False, False)]
        self._open_tags = Counter()
        self._line = []
        self._link_chars = 0
        self._links = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self.end_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a" and self._open[-1].in_link:
            self.end("a")
        elif tag in BLOCK_TAGS and not self._open[-1].is_unseen:
            self.end_line()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        _, block, in_link, is_hidden = self._open[-1]
        words = _extract_attribute_words(tag, attributes)
        is_hidden = is_hidden or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not is_hidden:
            block = self._add(
                Node(
                    block,
                    _resolve_semantic_tag(tag, attributes),
                    attributes.get("class", ""),
                    words,
                )
            )
        elif words & BOILERPLATE_WORDS and tag in ("span", "a", "ins"):
            # Inside code blocks, these keywords are syntax highlighting classes, not boilerplate.
            is_hidden = is_hidden or not (
                self._open_tags["pre"] or self._open_tags["code"]
            )
        is_link = tag == "a" and "href" in attributes and not is_hidden
        self._links += is_link
        self._open.append(_OpenElement(tag, block, in_link or is_link, is_hidden))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].block is not self._open[-2].block:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, escaped_text: str) -> None:
        current_element = self._open[-1]
        if escaped_text and not current_element.is_unseen:
            self._line.append(unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", escaped_text)))
            self._link_chars += (
                len(self._line[-1].strip()) if current_element.in_link else 0
            )

    def end_line(self) -> None:
        """Flush the buffered text into a text node."""
        if text := " ".join("".join(self._line).split()):
            line = self._add(Node(self._open[-1].block, text=text, chars=len(text)))
            line.link_chars = min(self._link_chars, len(text))
            line.links = line.tags = self._links
        self._line, self._link_chars, self._links = [], 0, 0

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract keywords from class, id and role. Skip heading ids, which only repeat the text."""
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    return telling_words(
        " ".join(attributes[name] for name in attr_names if name in attributes)
    )


def _resolve_semantic_tag(tag: str, attributes: dict[str, str]) -> str:
    role = attributes.get("role")
    return role if tag in ("div", "section") and role in ("article", "main") else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )
