"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag and little link text. Each node is scored by its link-adjusted
text density, and the node with the highest sum of child densities contains the article. The
minimum density on the path from that node to the body is the threshold for additional content.
"""

from itertools import takewhile
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.page_furniture import find_boilerplate
from tallyline.llm.page_tree import (
    HEADING_TAGS,
    Node,
    find_declared_content,
    parse_page,
    collect_subtree_nodes,
)
from tallyline.llm.tasks import make_text_udf
from tallyline.plans.parallelism import ensure_min_parallelism

# Elements that can be part of an article but never its root container.
_CONTENT_TAGS = HEADING_TAGS | {
    "",
    *"blockquote dd dl figure li ol p pre table tbody tr ul".split(),
}
# Density sum multiplier for content identified by semantic markup or, failing that, by the title.
_DECLARED_CONTENT_WEIGHT = 4
# When markup and title agree, even a very short article must outscore a long notice.
_TITLED_ARTICLE_WEIGHT = 256
# Minimum fraction of the best score needed to include a node with no other content signal.
_MIN_PART_RATIO = 0.25
# A container with multiple links is a menu if at least this fraction of its text is link text.
_MENU_LINK_RATIO = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text`` and its length, ``n_chars``.

    Existing columns with those two names are overwritten; all others are preserved. Rows are
    processed independently. Pages that are null, empty or contain no prose yield an empty string.
    """
    extracted_df = (
        ensure_min_parallelism(pages)
        .withColumn("text", main_text_column(F.col("html")))
        .drop("html")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text_column(html: Column) -> Column:
    """Apply ``html_to_main_text`` to a column of HTML."""

    def extract_batch(batch: pa.Array) -> list[str]:
        return [html_to_main_text(page) for page in batch.to_pylist()]

    return make_text_udf(extract_batch, "string")(html)


def html_to_main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace normalized."""
    nodes = parse_page(html)
    boilerplate = find_boilerplate(nodes)
    content_nodes = _find_content_roots(nodes, _compute_densities(nodes, boilerplate))
    for node in nodes:
        if (
            node.parent in content_nodes
            and node not in boilerplate
            and not _is_menu(node)
        ):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted to favor non-link text; 0 if all text is link text."""
    if node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    links = max(node.links, 1)
    link_chars = max(node.link_chars, 1)
    node_link_weight = node.chars / (node.chars - node.link_chars) * link_chars
    base = log(node_link_weight + body.link_chars / body.chars * node.chars + e)
    return node.chars / tags * log(1 + node.chars / link_chars * tags / links, base)


def _compute_densities(nodes: list[Node], boilerplate: set[Node]) -> dict[Node, float]:
    """Aggregate counts bottom-up in place and return each node's density.

    Boilerplate contributes tags but no text, which lowers the density of its ancestors.
    """
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.tags += node.tags + bool(node.tag)
        if node in boilerplate:
            node.chars = node.link_chars = node.links = 0
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
    return {node: composite_density(node, nodes[0]) for node in nodes}


def _find_content_roots(nodes: list[Node], densities: dict[Node, float]) -> set[Node]:
    """Return the roots of the top-scoring subtree and of further content meeting its threshold."""
    weights = _compute_node_weights(nodes)
    scores = {
        node: sum(map(densities.get, node.children)) * weights.get(node, 1)
        for node in nodes
    }
    path = [max(nodes, key=scores.get)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(map(densities.get, path))
    articles = [node for node in path if node.tag == "article"]
    best = (
        articles[0]
        if articles
        else next(node for node in path if node.tag not in _CONTENT_TAGS)
    )
    # A container starting with a heading is self-contained, so exclude unmarked nodes outside it.
    sections = (
        node for node in path if node.children and node.children[0].tag in HEADING_TAGS
    )
    scope = collect_subtree_nodes(
        nodes, [nodes[0] if articles else next(sections, nodes[0])]
    )

    def continues_article(node: Node) -> bool:
        if node.kind == best.kind:
            is_marked = not articles and (node.classes or node.tag == "section")
            return bool(is_marked) or (
                node in scope and scores[node] >= _MIN_PART_RATIO * scores[best]
            )
        is_sibling = node.parent is best.parent and node.parent.tag != "body"
        return not articles and is_sibling and node.tag in _CONTENT_TAGS

    roots = {best}
    path_nodes = set(path)
    stack = [nodes[0]]
    while stack:
        node = stack.pop()
        if node is best or not densities[node]:
            continue
        if node in path_nodes:
            stack.extend(node.children)
        elif densities[node] >= threshold and continues_article(node):
            roots.add(node)
        elif densities[node] >= threshold:
            stack.extend(node.children)
    return roots if articles else roots | _find_related_article_nodes(best, nodes)


def _compute_node_weights(nodes: list[Node]) -> dict[Node, int]:
    """Return score multipliers for content identified by markup or, failing that, by the title.

    Content identified by both gets the highest weight.
    """
    titles = [node for node in nodes if node.tag == "h1" and node.chars]
    titled_nodes = collect_subtree_nodes(
        nodes, (title.parent for title in titles if title.parent is not nodes[0])
    )
    title_ancestors = set(titles)
    for node in reversed(nodes[1:]):
        if node in title_ancestors:
            title_ancestors.add(node.parent)
    weights = dict.fromkeys(
        find_declared_content(nodes) or titled_nodes, _DECLARED_CONTENT_WEIGHT
    )
    titled_article_nodes = collect_subtree_nodes(
        nodes, (node for node in title_ancestors if node.tag == "article")
    )
    return weights | dict.fromkeys(titled_article_nodes, _TITLED_ARTICLE_WEIGHT)


def _find_related_article_nodes(content_root: Node, nodes: list[Node]) -> set[Node]:
    """Return the nearby title of an untitled content root and the related siblings after it.

    Related siblings are content elements or containers of the same kind as the root. These nodes
    belong to the article even if they are too short to meet the density threshold.
    """
    if content_root is nodes[0]:
        return set()
    subtree = collect_subtree_nodes(nodes, [content_root])
    parent_subtree = collect_subtree_nodes(nodes, [content_root.parent])
    titles = [
        node
        for node in nodes
        if node.tag == "h1" and node.chars and node in parent_subtree
    ]
    if not subtree.isdisjoint(titles):
        return set()
    siblings = [
        node
        for node in content_root.parent.children
        if node.chars and not _is_menu(node)
    ]
    preceding = takewhile(lambda node: node is not content_root, siblings)
    title = (
        titles[-1]
        if titles
        else next((n for n in preceding if n.tag in HEADING_TAGS), None)
    )
    if title not in siblings or content_root.parent is nodes[0]:
        return {title} - {None}
    following = siblings[siblings.index(title) :]
    return {
        node
        for node in following
        if node.kind == content_root.kind or node.tag in _CONTENT_TAGS
    }


def _is_menu(node: Node) -> bool:
    """Return whether the node is a container of mostly links or a ``div`` holding only a link."""
    if node.links == 1:
        return (
            node.tag == "div"
            and node.link_chars == node.chars
            and not node.children[0].tag
        )
    is_container = (
        node.tag not in ("", "p", "li", "td") and node.tag not in HEADING_TAGS
    )
    return (
        is_container
        and node.links > 1
        and node.link_chars >= _MENU_LINK_RATIO * node.chars
    )
