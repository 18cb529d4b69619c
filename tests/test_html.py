"""Tests for HTML column expressions, using synthetic and deliberately malformed markup."""

import random
import time
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tallyline.functions import html

FRAGMENTS = [
    '<a href="/plain">',
    "<A HREF='/upper?x=1&amp;y=2'>",
    "<a class=x href=/bare/path>",
    '<a title="next > last" href="/after-bracket">',
    "<a title='href=\"/decoy\"' data-href=/decoy href = ' /padded '>",
    '<a\nhref="&#47;&#x2F;&eacute;&amp;amp;">',
    '<a name="top">',
    '<a href="">',
    '<a href="/self-closed"/>',
    "</a>",
    '<abbr href="/not-an-anchor">',
    "<img alt='<a href=\"/in-attribute\">'>",
    '<!-- <a href="/in-comment"> <div class="filter"> -->',
    "<script>if (a < b) { x = '<a href=\"/in-script\"></div>' }</script>",
    '<STYLE type="text/css"><a href="/in-style"></STYLE>',
    "<!DOCTYPE html>",
    "<div>",
    '<div class="filter">',
    "<DIV id=m class='menu\tfilter'>",
    '<div class="filters">',
    '<div class="Filter">',
    '<span class="filter">',
    "</div>",
    "</DIV >",
    "</div>",
    'it\'s 1 < 2 "and" 3 > 2',
    "\n",
]


class AnchorParser(HTMLParser):
    """Reference implementation of href extraction, built on the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.everywhere = []
        self.in_menu = []
        self._open_divs = []
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        values = dict(attributes)
        if tag == "div":
            self._open_divs.append("filter" in values.get("class", "").split())
        elif tag == "a":
            self.everywhere.append(values.get("href"))
            if any(self._open_divs):
                self.in_menu.append(values.get("href"))

    def handle_endtag(self, tag):
        if tag == "div" and self._open_divs:
            self._open_divs.pop()


def all_hrefs(page):
    return html.hrefs(html.opening_tags(page, "a"))


def menu_hrefs(page):
    return html.hrefs(html.anchors_within(page, "div", "filter"))


def table_texts(page):
    def row_texts(row):
        return F.transform(html.cells(row), html.text)

    return F.transform(
        html.tables(page), lambda table: F.transform(html.rows(table), row_texts)
    )


def test_anchors_match_reference_parser_on_random_and_truncated_pages(build):
    rng = random.Random(7)
    pages = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    pages += [page[: rng.randrange(len(page) + 1)] for page in pages]
    parsed = list(map(AnchorParser, pages))
    assert build.evaluate("string", pages, all_hrefs) == [
        page.everywhere for page in parsed
    ]
    assert build.evaluate("string", pages, menu_hrefs) == [
        page.in_menu for page in parsed
    ]


def test_valueless_and_duplicate_attributes(build):
    pages = [
        "<a href>",
        "<a href=1 href=2>",
        "<a hreflang=en>",
        "<a x='1'href='2'>",
        "<a href=>",
    ]
    assert build.evaluate("string", pages, all_hrefs) == [
        [""],
        ["1"],
        [None],
        ["2"],
        [""],
    ]


def test_entities_are_decoded_once(build):
    cases = {
        "&amp;lt;": "&lt;",
        "&apos;&nbsp;&Scaron;&lbrace;": "'\xa0Š{",
        "&#39;&#x1F3C0;&#65&#x00000041;": "'🏀AA",
        "&#0;&#xD800;&#99999999999;": "���",
        "&#150;": "–",
        "a & b &unknown; &": "a & b &unknown; &",
        "?a=1&copy=2&amp b": "?a=1&copy=2& b",
        None: None,
    }
    assert build.evaluate("string", cases, html.unescape) == list(cases.values())


def test_cell_text_strips_tags_and_surrounding_whitespace(build):
    page = "<table><tr><th> <b>A</b> <i>B</i>\n</th><td>1<!-- 2 --><script>3</script>&nbsp;</td>"
    assert build.evaluate("string", [page], table_texts) == [[[["A B", "1"]]]]


def test_missing_end_tags_and_truncated_tables(build):
    pages = [
        "<table><tr><td>1<td>2<TR><td>3</table>4",
        "<table><tr><td>1</td><td>2</td><td data-st",
    ]
    assert build.evaluate("string", pages, table_texts) == [
        [[["1", "2"], ["3"]]],
        [[["1", "2"]]],
    ]


def test_truncated_end_tag_preserves_cell(build):
    pages = ["<table><tr><td>13" + "</td>"[:length] for length in range(6)]
    assert build.evaluate("string", pages, table_texts) == [[[["13"]]]] * len(pages)


def test_nested_table_does_not_close_outer_table(build):
    page = "</table><table><tr><td>a<table><tr><td>x</table></td><td>b</td></tr><tr><td>c</table>"
    assert build.evaluate("string", [page], table_texts) == [
        [[["ax", "b"], ["c"]], [["x"]]]
    ]


def test_nested_table_rows_are_in_document_order(build):
    def row_texts(page):
        return F.transform(
            html.rows(page), lambda row: F.transform(html.cells(row), html.text)
        )

    inner = "<TABLE><tr><td>x<table><tr><td>y</table><tr><th>z</TABLE>"
    page = f"<table><tr><td>a{inner}b<td>c<tr><td>d<table><tr><td>open"
    expected = [["axyzb", "c"], ["xy"], ["y"], ["z"], ["dopen"], ["open"]]
    assert build.evaluate("string", [page, "", None], row_texts) == [expected, [], None]


def test_runtime_scales_roughly_linearly_with_page_size(build):
    def time_extraction(count):
        page = (
            '<div class="filter">'
            + "<div><a href=/x></a></div><table><tr><td>1</table>" * count
        )
        start = time.perf_counter()
        for extract in (menu_hrefs, html.tables):
            assert len(*build.evaluate("string", [page], extract)) == count
        return time.perf_counter() - start

    assert 20 * time_extraction(3000) > time_extraction(30_000)


def test_very_long_pages_are_fully_parsed(build):
    suffix = '<div class="filter"><a href="/last">'
    fillers = [
        "<p>x</p>" * 100_000,
        "<" * 300_000 + " ",
        f"<script>{'<b>' * 100_000}</script>",
    ]
    fillers += [
        f"<!--{'-' * 300_000}-->",
        f"<p {'a=b ' * 100_000}>",
        "<div></div>" * 20_000,
    ]
    pages = [filler + suffix for filler in fillers]
    assert build.evaluate("string", pages, all_hrefs) == [["/last"]] * len(pages)
    assert build.evaluate("string", pages, menu_hrefs) == [["/last"]] * len(pages)
