"""Tests for main text extraction on synthetic HTML pages, some deliberately malformed."""

import html
import random
import re

import pytest

from tallyline.llm import queries
from tallyline.llm.corpus import read_table
from tallyline.llm.main_text import extract_main_text, html_to_main_text
from tests.comparing import assert_rows_equal
from tests.llm.made_up import generate_text

LINES = [generate_text(n, 30 + 7 * n) for n in range(6)]
FIRST, SECOND = (
    "".join(f"<p>{line}</p>" for line in half) for half in (LINES[:3], LINES[3:])
)
ARTICLE = f"<h1>Title</h1>{FIRST}{SECOND}"
MENU = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_text(n, 2)}</a>" for n in range(8))
    + "</ul>"
)
NOTE = generate_text(50, 14)
LONG_COMMENTS = "".join(
    f"<div><a href=/u>reader</a><p>{generate_text(60 + n, 150)}</p></div>"
    for n in range(9)
)
SHORT_COMMENTS = "".join(
    f"<div><a href=/u>reader</a><p>{generate_text(70 + n, 20)}</p></div>"
    for n in range(4)
)
COMMENTS_WITH_AUTHOR = "".join(
    f"<div><b>reader</b><p>{generate_text(80 + n, 150)}</p></div>" for n in range(40)
)
COMMENTS_WITHOUT_AUTHOR = "".join(
    f"<article><p>{generate_text(80 + n, 150)}</p></article>" for n in range(40)
)
H2_ARTICLE = ARTICLE.replace("h1>", "h2>")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTE}</header><nav>{MENU}</nav><main><article>{ARTICLE}
        <footer>{NOTE}</footer></article><aside>{NOTE}</aside></main><footer>{NOTE}</footer>""",
    "title in a header": f"<article><header><h1>Title</h1></header><div>{FIRST}{SECOND}</div>",
    "named boxes": f"""<div class="page has-sidebar"><div id=cookieNotice>{NOTE}</div>
        <div class=post>{ARTICLE}</div><div class=sidebar>{NOTE}</div><div id=comments>{LONG_COMMENTS}""",
    "bare boxes": f"""<div>{MENU}</div><div>{NOTE}</div><div><div>{ARTICLE}</div>
        <div><p>{NOTE}</p>{MENU}</div></div><div>{SHORT_COMMENTS}</div><div>{NOTE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>{NOTE}</table>",
    "title beside it": f"<div>{MENU}</div><div><h1>Title</h1><div>{FIRST}{SECOND}</div></div>",
    "title in a box": f"""<div class=site-header><h1>Site</h1></div><div class=post-header>
        <h1>Title</h1></div><div class=post-body>{FIRST}{SECOND}</div>""",
    "bare site name": f"<h1>Site</h1>{MENU}<div>{ARTICLE}</div>",
    "long bare comments": f"{MENU}<div><div>{ARTICLE}</div><div>{SHORT_COMMENTS * 5}</div></div>",
    "split by an advert": f"""{MENU}<div><h1>Title</h1><div class=part>{FIRST}</div>
        <div class=x7>{NOTE}</div><div class=part>{SECOND}</div></div>{MENU}""",
    "uneven parts": f"""{MENU}<div><h1>Title</h1><div>{LINES[0]}</div>
        <div><p>{"<p>".join(LINES[1:])}</div></div><div>{NOTE}</div>""",
    "clutter inside": f"""<article><h1>Title</h1>{FIRST}<div class=ad-slot>{NOTE}</div>{MENU}
        <script>w("<p>x</p>")</script><p hidden>{NOTE}</p><form><p>{NOTE}</form>{SECOND}
        <section class=comments><article>{LONG_COMMENTS}</article></section></article>""",
    "open bookmark": f"{MENU}<a name=top><article><h1>Title</h1>{FIRST}<a id=half>{SECOND}",
    "wrapped in a form": f"<form>{MENU}<div>{ARTICLE}</div></form>",
    "lines in boxes": f"{MENU}<div><h1>Title</h1><div>{'</div><div>'.join(LINES)}</div></div>",
    "line breaks": f"{MENU}<div><h1>Title</h1>{'<br><br>'.join(LINES)}</div><div>{NOTE}</div>",
    "wrapper named after its sidebar": f"""<div class=content-sidebar-wrap>
        <div class=content>{H2_ARTICLE}</div><div class=sidebar>{NOTE}</div></div>""",
    "post in a widget": f"{MENU}<div class=widget><div class=post>{H2_ARTICLE}</div></div>",
    "minor title in a form": f"<form>{MENU}<div>{H2_ARTICLE}</div></form>",
    "minor title in a header": f"""<header><h1>Site</h1></header>
        <article><header><h2>Title</h2></header>{FIRST}{SECOND}</article>""",
    "minor title beside it": f"{MENU}<div><h2>Title</h2><div>{FIRST}{SECOND}</div></div>",
    "header in a bare box": f"{MENU}<div><header><h1>Title</h1></header>{FIRST}{SECOND}</div>",
    "state in a class": f"{MENU}<div class='post comments-open'>{H2_ARTICLE}</div>",
    "roles": f"{MENU}<div role=main>{H2_ARTICLE}</div><div><p>{generate_text(90, 400)}</p></div>",
    "names run together": f"""<div class=cookiebar>{NOTE}</div><div><h1>Title</h1>{FIRST}
        <div class=adbox>{NOTE}</div>{SECOND}<ol class=commentlist><li>{NOTE}</ol></div>""",
    "bare advert": f"<div><h1>Title</h1>{FIRST}<div><a href=//shop>{NOTE}</a></div>{SECOND}</div>",
    "comments as articles": f"<main><article>{ARTICLE}</article><section>{COMMENTS_WITHOUT_AUTHOR}</section></main>",
    "comments with bylines": f"{MENU}<div>{ARTICLE}</div><div>{COMMENTS_WITH_AUTHOR}</div>",
    "comments with links": f"{MENU}<div>{ARTICLE}{LONG_COMMENTS * 5}</div>",
    "comments under a heading": f"<div>{ARTICLE}<div><h3>2 Kommentare</h3><p>{NOTE}</div></div>",
    "long bare notice": f"<div><p>{generate_text(90, 150)}</p></div>{MENU}<div>{ARTICLE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert html_to_main_text(page).split("\n") == ["Title", *LINES]


def test_preserves_block_text_regardless_of_inline_markup():
    page = """<article><h2>A &amp;amp;\n B</h2><p><b>un<i>closed &#x1F3C0;&nbsp;<p>See
        <a href=/x>this </a>.<!-- <p>no --><p><a href=/y>Only a link</a>
        <ul><li>one<li>two</ul><p>1 < 2<p> <p>x"""
    expected = [
        "A &amp; B",
        "unclosed 🏀",
        "See this .",
        "Only a link",
        "one",
        "two",
        "1 < 2",
        "x",
    ]
    assert html_to_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "part, lines",
    [
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        (f"<ol>{f'<li><b>Step</b><p>{NOTE}</p></li>' * 3}</ol>", ["Step", NOTE] * 3),
        (
            f"<section><h2><a href=#part>Part</a></h2><p>{NOTE}</section>" * 3,
            ["Part", NOTE] * 3,
        ),
    ],
    ids=["heading", "listing", "steps", "sections"],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_content_that_resembles_boilerplate(tag, part, lines):
    page = f"{MENU}<{tag}>{ARTICLE}{part}</{tag}>"
    assert html_to_main_text(page).split("\n") == ["Title", *LINES, *lines]


def test_keeps_short_blocks_around_densest_container():
    page = f"{MENU}<div><h1>Title</h1><p>Lead<div>{FIRST}{SECOND}</div><h2>End</h2><ul><li>a</div>"
    assert html_to_main_text(page).split("\n") == ["Title", "Lead", *LINES, "End", "a"]


@pytest.mark.parametrize("name", ["", "sidebar", "comments"])
def test_prefers_short_article_over_long_container(name):
    container = f"<div class='{name}'><div class=content>{FIRST}{SECOND}</div></div>"
    assert (
        html_to_main_text(f"{container}{MENU}<article><h1>Title</h1><p>Tiny.</article>")
        == "Title\nTiny."
    )


def test_comments_only_page_yields_empty_text():
    assert (
        html_to_main_text(
            f"{MENU}<div id=comments><div class=content>{LONG_COMMENTS}</div></div>"
        )
        == ""
    )


def test_fuzzed_markup_yields_subsequence_of_input_words():
    tags = (
        "a article div form h1 h2 header li main p pre section span table td ul".split()
    )
    attributes = [
        "",
        "",
        "class=post",
        "class=sidebar",
        "id=comments",
        "role=main",
        "href=/",
    ]
    for rng in map(random.Random, range(3000)):
        parts = [
            rng.choice([f"<{tag} {rng.choice(attributes)}>", f"</{tag}>", f" {i} "])
            for i, tag in enumerate(rng.choices(tags, k=rng.randrange(60)))
        ]
        words = html_to_main_text("".join(parts)).split()
        assert words == [part.strip() for part in parts if part.strip() in words]


def test_extracts_articles_from_dataset_pages(spark, data_dir):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_table(spark, data_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)


def test_edge_case_rows(build):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOTE}</nav>{MENU}", ""),
        ("bare", "bare"),
    ] * 2
    cases += [("<div>" * 20_000 + "deep", "deep"), ("</p><![x]><p>cut <a hre", "cut")]
    cases += [("<p><b>long" * 30_000, "\n".join(["long"] * 30_000))]
    cases += [(f"<p>a&#{'9' * 5000};", "a�")]
    schema = "page_id long, html string, text int, n_chars string"
    pages_df = build.table(schema, [(None, page, 0, "extra") for page, _ in cases])
    assert_rows_equal(
        extract_main_text(pages_df), [(None, text, len(text)) for _, text in cases]
    )
    assert extract_main_text(build.table(schema, [])).isEmpty()
