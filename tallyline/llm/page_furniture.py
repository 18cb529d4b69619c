"""Boilerplate detection for web pages: menus, notices, ads, comments and other non-article content.

Boilerplate can be as text-dense as the article, so it is excluded before densities are compared.
Most is detected by tag or attribute keywords. Unmarked comments are detected by repeated structure.
"""

import re
from collections.abc import Iterator
from itertools import groupby

from tallyline.llm.page_names import (
    ARTICLE_WORDS,
    COMMENT_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
)
from tallyline.llm.page_tree import (
    HEADING_TAGS,
    Node,
    find_declared_content,
    collect_subtree_nodes,
)

# Tags that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
# Matches comment section headings in English, German, French and Spanish, with an optional count.
_COMMENT_HEADING_RE = re.compile(
    r"[\W\d]*(?:comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_MAX_BYLINE_CHARS = 60
# Minimum prose length at which a container marked as boilerplate likely wraps an untitled article.
_MIN_WRAPPED_CHARS = 400


def find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Return all boilerplate nodes and their descendants. Expects a freshly parsed page."""
    marked = collect_subtree_nodes(nodes, _find_marked_boilerplate(nodes))
    unmarked = [node for node in nodes if node not in marked]
    return marked | collect_subtree_nodes(
        nodes, [*_find_secondary_articles(unmarked), *_find_comment_threads(unmarked)]
    )


def _get_boilerplate_markers(node: Node) -> frozenset[str]:
    return node.words & BOILERPLATE_WORDS | _BOILERPLATE_TAGS & {node.tag}


def _get_content_signals(node: Node) -> set[str]:
    """Return the signals of article content in the element itself, ignoring its descendants."""
    if node.tag in HEADING_TAGS:
        return {node.tag, "heading"}
    has_content_keyword = node.words & CONTENT_WORDS and not _get_boilerplate_markers(
        node
    )
    return {node.tag} & {"main", "article"} | (
        {"name"} if has_content_keyword else set()
    )


def _find_marked_boilerplate(nodes: list[Node]) -> Iterator[Node]:
    """Yield elements marked as boilerplate, unless they wrap the article or contain its title."""
    prose_chars = {node: node.chars - node.link_chars for node in nodes}
    signals = {node: _get_content_signals(node) for node in nodes}
    candidates = [node for node in nodes if _get_boilerplate_markers(node)]
    marked_nodes = collect_subtree_nodes(nodes, candidates)
    declared_content = find_declared_content(nodes)
    unmarked_lines = [
        node for node in nodes if prose_chars[node] and node not in marked_nodes
    ]
    has_unmarked_content = any(
        line in declared_content or line.parent.tag in HEADING_TAGS
        for line in unmarked_lines
    )
    min_wrapped_chars = max(
        _MIN_WRAPPED_CHARS, 10 * sum(map(prose_chars.get, unmarked_lines))
    )
    article_nodes = collect_subtree_nodes(
        nodes, (n for n in nodes if n.tag == "article" or n.words & ARTICLE_WORDS)
    )
    for node in reversed(nodes[1:]):
        prose_chars[node.parent] += prose_chars[node]
        signals[node.parent] |= signals[node]

    def wraps_article(node: Node) -> bool:
        if "main" in signals[node] or 2 * prose_chars[node] <= prose_chars[nodes[0]]:
            return "main" in signals[node]
        is_form = node.tag == "form"
        if "h1" in signals[node] or (is_form and "article" in signals[node]):
            return True
        if (
            has_unmarked_content
            or prose_chars[node] < min_wrapped_chars
            or _get_boilerplate_markers(node) & COMMENT_WORDS
        ):
            return False
        return bool(signals[node] if is_form else signals[node] & {"article", "name"})

    def contains_title(node: Node) -> bool:
        if _get_boilerplate_markers(node) == {"header"} and "heading" in signals[node]:
            has_sibling_paragraph = (
                node.parent in paragraph_parents and node.parent is not nodes[0]
            )
            return (
                node in declared_content
                or node in article_nodes
                or has_sibling_paragraph
            )
        return "h1" in signals[node] and node in declared_content

    paragraph_parents = {
        node.parent for node in nodes if node.tag == "p" and node not in marked_nodes
    }
    for node in candidates:
        if not contains_title(node) and (
            node.tag == "header" or not wraps_article(node)
        ):
            yield node


def _find_secondary_articles(nodes: list[Node]) -> list[Node]:
    """If an ``article`` has an ``h1`` and prose, return the others, which are teasers or comments."""
    enclosing_article = {None: None}
    for node in nodes:
        enclosing_article[node] = (
            node if node.tag == "article" else enclosing_article[node.parent]
        )
    lines = [node for node in nodes if node.text and enclosing_article[node]]
    titled_articles = {
        enclosing_article[line] for line in lines if line.parent.tag == "h1"
    }
    primary_nodes = titled_articles & {
        enclosing_article[line] for line in lines if line.parent.tag not in HEADING_TAGS
    }
    for node in reversed(nodes):
        if node in primary_nodes:
            primary_nodes.add(node.parent)
    return [
        node
        for node in nodes
        if primary_nodes and node.tag == "article" and node not in primary_nodes
    ]


def _find_comment_threads(nodes: list[Node]) -> Iterator[Node]:
    """Yield comment containers that appear after the start of the article.

    A thread is a container with a comment heading or a trailing run of similar containers with
    author bylines. Next to paragraphs, only linked bylines count, because how-to steps and FAQ
    entries have the same structure.
    """
    first_lines = {node: node for node in nodes if node.text}
    last_lines = dict(first_lines)
    for node in reversed(nodes[1:]):
        if node in first_lines:
            first_lines[node.parent] = first_lines[node]
            last_lines.setdefault(node.parent, last_lines[node])
    paragraph_parents = {
        node.parent for node in nodes if node.tag == "p" and node in first_lines
    }
    article_nodes = collect_subtree_nodes(
        nodes, (node for node in nodes if node.tag == "article")
    )

    def get_comment_kind(block: Node) -> tuple[str, str] | None:
        first = first_lines[block]
        last = last_lines[block]
        starts_with_plain_text = first.parent is block or first.parent.tag in (
            "div",
            "p",
        )
        if (
            block.tag not in ("article", "div", "li", "section")
            or first is last
            or not starts_with_plain_text
        ):
            return None
        is_outside_content = (
            block.parent not in article_nodes
            and not paragraph_parents & {block.parent, block.parent.parent}
        )
        has_byline = (
            first.chars <= _MAX_BYLINE_CHARS and first.parent.kind != last.parent.kind
        )
        has_link = any(
            n.chars <= min(2 * n.link_chars, _MAX_BYLINE_CHARS) for n in (first, last)
        )
        return block.kind if has_link or (has_byline and is_outside_content) else None

    nodes_after_start = _find_nodes_after_article_start(nodes)
    for node in (node for node in nodes if node.tag and node in first_lines):
        first = first_lines[node]
        has_short_heading = (
            first.parent.tag in HEADING_TAGS and first.chars <= _MAX_BYLINE_CHARS
        )
        if (
            node in nodes_after_start
            and has_short_heading
            and _COMMENT_HEADING_RE.fullmatch(first.text)
        ):
            yield node
        reversed_children = (
            child for child in reversed(node.children) if child in first_lines
        )
        for kind, group in groupby(reversed_children, get_comment_kind):
            group = list(group)
            if kind and len(group) > 1 and group[-1] in nodes_after_start:
                yield from group
            elif any(block.tag == "p" for block in group):
                break


def _find_nodes_after_article_start(nodes: list[Node]) -> set[Node]:
    """Return the nodes after the first prose line that follows a heading or ``article`` start tag."""
    node_iter = iter(nodes)
    next(
        (
            node
            for node in node_iter
            if node.tag in HEADING_TAGS or node.tag == "article"
        ),
        None,
    )
    next(
        (
            n
            for n in node_iter
            if n.chars > n.link_chars and n.parent.tag not in HEADING_TAGS
        ),
        None,
    )
    return set(node_iter)
