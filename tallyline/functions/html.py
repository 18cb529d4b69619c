"""Column expressions that extract anchors, tables and text from possibly malformed HTML.

Each extraction is a single left-to-right scan that skips whole tags, comments and scripts, so
markup embedded in them is never matched. Patterns are possessive and anchored at the end of the
previous match, so they do not backtrack and run time is roughly linear in page length. Names are
case-insensitive, attribute values may be unquoted, end tags may be missing, and truncated pages
are parsed up to the last complete tag.
"""

import json
import re
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*'|(?!["'])[^\s>]*)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
# Matches the rest of a tag. Only a quote after "=" opens a quoted value, where ">" is literal.
_TAG_REST = rf"(?>[^>=]*)(?:=(?>\s*){_ATTRIBUTE_VALUE}[^>=]*)*+>"
# The following patterns start after a "<". Scripts and styles extend to their own end tag.
_COMMENT = r"!--.*?(?:-->|\z)|[!?][^>]*>?"
_SCRIPT, _STYLE = (
    rf"{name}{_NAME_END}{_TAG_REST}(?>[^<]*)(?:<(?!/{name}{_NAME_END})[^<]*)*+"
    for name in ("script", "style")
)
_AFTER_BRACKET = rf"/[a-z]{_TAG_REST}|{_SCRIPT}|{_STYLE}|[a-z]{_TAG_REST}|{_COMMENT}"
_TRUNCATED_TAG = r"/?(?:[a-z].*|\z)"
# The semicolon is optional, but query string parameters such as "&copy=1" are not entities.
_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
# Spark map lookups are linear scans, so put entities for the most common characters first.
_NAMED_ENTITIES = json.dumps(
    {name: html5[name] for name in sorted(html5, key=html5.get)}
)
_CELL = "td|th"
_TABLE_TAG = rf"(?i)</?(?:table|tr|{_CELL}){_NAME_END}"
_INERT_TAG = "$0-inner"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# HTML decodes numeric entities 128 to 159 as Windows-1252, not as control characters.
_CP1252_TRANSLATION = [
    bytes(range(128, 160)).decode(c, "replace") for c in ("latin-1", "cp1252")
]


def _tag_pattern(names: str) -> str:
    return rf"<(?:{names}){_NAME_END}{_TAG_REST}"


def _until_tag_pattern(names: str) -> str:
    """Build a regex matching up to the next tag in ``names``, skipping embedded markup."""
    return rf"(?>[^<]*)(?:<(?!(?:{names}){_NAME_END})(?:{_AFTER_BRACKET}|(?!/?[a-z]))[^<]*)*+"


def _scan_tags(markup: Column, names: str, stop_names: str | None = None) -> Column:
    """Extract tags matching ``names``, with content up to the next ``stop_names`` tag if given."""
    content = _until_tag_pattern(stop_names) if stop_names else ""
    pattern = rf"(?is)\G{_until_tag_pattern(names)}({_tag_pattern(names)}{content})"
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _decode_entity(entity: Column) -> Column:
    """Decode an entity such as ``amp;``, ``#38;`` or ``#x26;``, or return null if unknown."""
    hex_code = F.conv(
        F.regexp_extract(entity, r"(?i)\A#x0*([0-9a-f]{1,6});?\z", 1), 16, 10
    )
    code = F.coalesce(hex_code, F.regexp_extract(entity, r"\A#([0-9]+)", 1)).try_cast(
        "int"
    )
    is_valid_code = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    numeric = F.when(
        is_valid_code, F.translate(character, *_CP1252_TRANSLATION)
    ).otherwise("�")
    named_entities = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    return (
        F.when(entity == "amp;", "&")
        .when(entity.startswith("#"), numeric)
        .when(entity != "", F.try_element_at(named_entities, entity))
    )


def unescape(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, leaving other ampersands unchanged."""

    def decode_leading_entity(chunk: Column) -> Column:
        decoded = let(F.regexp_extract(chunk, _ENTITY, 1), _decode_entity)
        return F.coalesce(
            F.concat(decoded, F.regexp_replace(chunk, _ENTITY, "")), chunk
        )

    def decode(escaped: Column) -> Column:
        chunks = F.transform(F.split(escaped, "(?=&)"), decode_leading_entity)
        return F.when(escaped.contains("&"), F.array_join(chunks, "")).otherwise(
            escaped
        )

    return let(text, decode)


def raw_attribute(element: Column, name: str) -> Column:
    """Return an undecoded attribute of the opening tag: null if absent, empty if valueless."""
    name_pattern = rf"{re.escape(name)}(?=[\s/>=])"
    pattern = (
        rf"(?i)\A<[^\s/>]++(?:[\s/]*+(?!{name_pattern}){_ATTRIBUTE})*+[\s/]*+{name_pattern}"
        r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    )
    return F.get(F.regexp_extract_all(element, F.lit(pattern), 1), 0)


def attribute(element: Column, name: str) -> Column:
    """Return the ``raw_attribute`` value with entities decoded."""
    return unescape(raw_attribute(element, name))


def hrefs(anchors: Column) -> Column:
    """Return the ``href`` of each anchor in an array."""
    return F.transform(anchors, lambda anchor: attribute(anchor, "href"))


def has_class(element: Column, name: str) -> Column:
    """Check whether one of an element's whitespace-separated classes is exactly ``name``."""
    classes = F.split(attribute(element, "class"), r"\s+")
    return F.coalesce(F.array_contains(classes, name), F.lit(False))


def text(markup: Column) -> Column:
    """Extract visible text: strip tags, comments and scripts, decode entities and trim."""
    visible = F.regexp_replace(
        markup, rf"(?is)<(?:{_AFTER_BRACKET}|{_TRUNCATED_TAG})", ""
    )
    return F.btrim(unescape(visible), F.lit(_WHITE_SPACE))


def opening_tags(markup: Column, name: str) -> Column:
    """Return all opening ``name`` tags in document order."""
    return _scan_tags(markup, re.escape(name))


def first_opening_tag(markup: Column, name: str) -> Column:
    """Return the first opening ``name`` tag or an empty string. Scanning stops at the match."""
    name = re.escape(name)
    return F.regexp_extract(
        markup, rf"(?is)\A{_until_tag_pattern(name)}({_tag_pattern(name)})", 1
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    The stride doubles on each pass, which avoids copying a growing array at every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def get_exponents(array: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )

    return let(
        values, lambda array: F.aggregate(get_exponents(array), array, scan_step)
    )


def _nesting_depths(chunks: Column, name: str) -> Column:
    """Return the nesting depth of ``name`` tags (opened minus closed) after each chunk's tag."""

    def get_depth_delta(chunk: Column) -> Column:
        prefix = F.substring(chunk, 1, len(name) + 3)
        is_match = prefix.rlike(rf"(?i)\A</?{re.escape(name)}{_NAME_END}")
        return F.when(~is_match, 0).when(chunk.startswith("</"), -1).otherwise(1)

    return _prefix_scan(
        F.transform(chunks, get_depth_delta), lambda left, right: left + right
    )


def anchors_within(markup: Column, container: str, css_class: str) -> Column:
    """Return each opening ``a`` tag at any depth in a ``container`` with ``css_class``, once.

    The scan state for a span of the page holds its minimum nesting depth (``lowest``) and the
    depth of the outermost matching container still unclosed (``open``). That container closes
    only when a lower depth is reached.
    """

    def make_state(min_depth: Column, open_depth: Column) -> Column:
        return F.struct(min_depth.alias("lowest"), open_depth.alias("open"))

    def init_state(chunk: Column, depth: Column) -> Column:
        return make_state(depth, F.when(has_class(chunk, css_class), depth))

    def merge_states(left: Column, right: Column) -> Column:
        open_depth = F.when(left["open"] <= right["lowest"], left["open"]).otherwise(
            right["open"]
        )
        return make_state(F.least(left["lowest"], right["lowest"]), open_depth)

    def extract_anchors(chunks: Column) -> Column:
        states = _prefix_scan(
            F.zip_with(chunks, _nesting_depths(chunks, container), init_state),
            merge_states,
        )
        enclosed = F.zip_with(
            chunks, states, lambda c, s: F.when(s["open"].isNotNull(), c)
        )
        return F.flatten(
            F.transform(F.array_compact(enclosed), lambda c: opening_tags(c, "a"))
        )

    names = f"/?{re.escape(container)}"
    return let(_scan_tags(markup, names, names), extract_anchors)


def _extract_table_elements(markup: Column, name: str) -> Column:
    """Extract ``table`` or ``tr`` elements at any depth, in document order.

    The page is split into chunks at these tags. When sorted by table depth and position, the chunk
    that starts an element is followed by the one that ends it. Any chunks between the two in the
    document belong to nested tables.
    """

    def describe_tag(chunk: Column, depth: Column, pos: Column) -> Column:
        prefix = F.lower(F.substring(chunk, 1, len("</table")))
        table_depth = depth + (prefix == "</table").cast("int")
        is_opening = prefix.startswith(f"<{name}")
        return F.struct(
            table_depth.alias("level"), pos.alias("place"), is_opening.alias("opens")
        )

    def assemble_elements(chunks: Column, depths: Column) -> Column:
        def mask_nested_tags(pos: Column, depth: Column) -> Column:
            """Rename a chunk's nested table tags, keeping any after the outer element resumes."""
            first_masked = F.regexp_replace(chunks[pos], rf"\A{_TABLE_TAG}", _INERT_TAG)
            all_masked = F.regexp_replace(chunks[pos], _TABLE_TAG, _INERT_TAG)
            return F.when(depths[pos] == depth, first_masked).otherwise(all_masked)

        def build_element(tag: Column, next_tag: Column) -> Column:
            start, depth = tag["place"], tag["level"]
            end = F.when(next_tag["level"] == depth, next_tag["place"]).otherwise(
                F.size(chunks)
            )
            parts = F.transform(
                F.sequence(start, end - 1),
                lambda pos: F.when(pos == start, chunks[pos]).otherwise(
                    mask_nested_tags(pos, depth)
                ),
            )
            return F.when(
                tag["opens"], F.struct(start, F.array_join(parts, "").alias("markup"))
            )

        tags = F.transform(
            depths, lambda depth, pos: describe_tag(chunks[pos], depth, pos)
        )
        elements = let(
            F.sort_array(tags),
            lambda ordered: F.transform(
                ordered, lambda tag, i: build_element(tag, F.get(ordered, i + 1))
            ),
        )
        return F.sort_array(F.array_compact(elements))["markup"]

    names = f"/?(?:table|{name})"
    return let(
        _scan_tags(markup, names, names),
        lambda chunks: let(
            _nesting_depths(chunks, "table"),
            lambda depths: assemble_elements(chunks, depths),
        ),
    )


def tables(markup: Column) -> Column:
    """Return all tables, including their opening tags, in document order.

    A nested table is returned as a separate element. Its text remains in the outer table, but its
    tags are renamed there so they do not match as rows or cells.
    """
    return _extract_table_elements(markup, "table")


def rows(markup: Column) -> Column:
    """Return all rows with their opening tags in document order. See ``tables`` for nesting."""
    return _extract_table_elements(markup, "tr")


def direct_rows(table: Column) -> Column:
    """Return the rows of a ``tables`` element. Faster than ``rows``, as no nesting remains."""
    return _scan_tags(table, "tr", "/?tr")


def cells(markup: Column) -> Column:
    """Return all ``th`` and ``td`` cells, including their opening tags, in document order."""
    return _scan_tags(markup, _CELL, f"/?(?:{_CELL}|tr)")
