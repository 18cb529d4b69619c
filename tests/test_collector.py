"""Collector tests against a synthetic site that includes deliberately malformed pages."""

from datetime import date

import pytest

from tallyline.collector import frontier, games, queries, results, sql
from tallyline.collector.run import collect_pages
from tallyline.collector.site import SiteConfig
from tallyline.collector.store import PageStore
from tallyline.schemas import GAME_RESULTS_SCHEMA
from tallyline.sources.inputs import read_input
from tallyline.sources.tables import Table
from tests import brute_force
from tests.building import (
    SITE_PREFIX,
    make_anchors,
    list_data_files,
    make_fetch,
    stopping_at,
)
from tests.comparing import query_duckdb, assert_rows_equal

SITE = SiteConfig(SITE_PREFIX, seasons=range(1994, 1996), years=(1994,))


def read_store_contents(store):
    return store.pages().select("collection", "page_key", "html")


def make_html_row(**cells):
    return "<tr>" + "".join(
        f"<td data-stat={name}>{text}" for name, text in cells.items()
    )


def make_box_score_table(side, *rows):
    opening_tag = (
        f"<TABLE class='wide box' data-side={side} data-team='{side} &amp; co'>"
    )
    return opening_tag + "".join(rows) + "</table>"


def test_only_seed_urls_are_recognised_as_index_pages(build):
    site = SiteConfig(
        SITE_PREFIX, "/{season}/list.cgi?l={league}", seasons=range(1999, 2001)
    )
    seeds = {
        url: code
        for code, _, url in site.seed_urls(build.leagues("A", "B_1.*")).collect()
    }
    non_seed_urls = [
        f"{SITE_PREFIX}/2001/list.cgi?l=A",
        f"{SITE_PREFIX}/1999/list-cgi?l=A",
    ]
    actual = build.evaluate("string", [*seeds, *non_seed_urls], site.indexed_league)
    assert len(seeds) == 4 and actual == [*seeds.values(), None, None]


def test_frontier_keeps_first_link_per_key_and_matches_exactly(build):
    links = [
        "/boxscores/1.html",
        "/boxscores/pbp/1.html",
        "/boxscores/",
        "/Boxscores/2.html",
    ]
    links += [
        "/boxscores/3.html?x=1",
        "http://other.example/boxscores/4.html",
        "/boxscores/5.html",
    ]
    pages = build.pages(
        ("standings", "a_1994.html", None, make_anchors("/boxscores/late/1.html")),
        ("standings", "Z_1994.html", None, make_anchors(*links)),
        ("standings", "Z_1994.csv", None, make_anchors("/boxscores/6.html")),
        ("scores", "5.html", None, ""),
    )
    expected = [
        ("1.html", SITE_PREFIX + links[0]),
        ("3.html?x=1", SITE_PREFIX + links[4]),
        ("4.html", links[5]),
    ]
    assert_rows_equal(frontier.build_box_score_frontier(pages, SITE), expected)


def test_store_keeps_first_write_and_skips_failed_fetches(spark, build, target):
    store = PageStore(spark, target)
    fetches = build.fetches(
        make_fetch(1, "/kept.html", "newer"),
        make_fetch(2, "/new.html", "not found", status=404),
        make_fetch(3, "/new.html", ""),
        make_fetch(4, "/other/new.html", "first"),
        make_fetch(5, "/new.html", "second"),
        make_fetch(6, "/", "no key"),
    )
    for _ in range(2):
        store.import_pages(
            build.pages(
                ("scores", "kept.html", None, ""), ("other", "new.html", None, "x")
            )
        )
        store.offer(fetches, "scores")
    expected = [
        ("scores", "kept.html", ""),
        ("other", "new.html", "x"),
        ("scores", "new.html", "first"),
    ]
    assert_rows_equal(read_store_contents(store), expected)


def test_interrupted_run_resumes_and_rerun_is_idempotent(spark, build, target):
    month_links = make_anchors("/gone/1994-a.html", "/1994-a.html", "/1994-b.html", "")
    menu = f'<div class="filter">{month_links}</div>'
    schedule = make_anchors("/boxscores/1.html", "/boxscores/2.html")
    fetches = build.fetches(
        make_fetch(
            1, "/leagues/A_1994_games.html", menu + make_anchors("/outside-1994.html")
        ),
        make_fetch(2, "/leagues/A_1994_games.html", "a later version"),
        make_fetch(3, "/1994-a.html", schedule),
        make_fetch(4, "/outside-1994.html", "unlinked"),
        make_fetch(5, "/boxscores/1.html", "box"),
        make_fetch(6, "/boxscores/2.html", None, status=None),
    )

    def run_collector():
        return collect_pages(
            build.leagues("A"),
            fetches,
            PageStore(spark, target),
            SITE,
            f"{target}-report",
        )

    with stopping_at(PageStore, "add", call=2):
        run_collector()
    run_collector()
    report = run_collector()
    expected_pages = [
        ("standings", "1994-a.html", schedule),
        ("scores", "1.html", "box"),
    ]
    assert_rows_equal(read_store_contents(PageStore(spark, target)), expected_pages)
    pending = [
        (None, "/leagues/A_1995_games.html"),
        ("standings", "/1994-b.html"),
        ("scores", "/boxscores/2.html"),
    ]
    assert_rows_equal(
        report.read("wanted_urls"),
        [(name, SITE_PREFIX + path) for name, path in pending],
    )
    assert_rows_equal(
        report.read("page_counts").select("collection", "pages"),
        [("standings", 1), ("scores", 1)],
    )


def test_interrupted_repair_preserves_all_pages(spark, build, target):
    pages = build.pages(
        ("scores", "cut.html", f"{SITE_PREFIX}/cut.html", "<html>"),
        ("scores", "empty.html", None, ""),
        ("scores", "lost.html", f"{SITE_PREFIX}/lost.html", ""),
        ("scores", "table.csv", None, "1,2"),
    )
    fetches = build.fetches(
        make_fetch(1, "/cut.html", "old</html>"),
        make_fetch(2, "/cut.html", "new</html>"),
        make_fetch(3, "/cut.html", "cut again"),
        make_fetch(4, "/any/empty.html", "by key</html>"),
        make_fetch(5, "/elsewhere/lost.html", "other address</html>"),
    )
    store = PageStore(spark, target, buckets=2)
    store.import_pages(pages)
    files_after_import = list_data_files(target)
    with stopping_at(Table, "_overwrite"):
        store.repair(fetches)
    assert store.pages().count() == 4

    store = PageStore(spark, target, buckets=2)
    store.repair(fetches)
    expected = {
        "cut.html": "new</html>",
        "empty.html": "by key</html>",
        "lost.html": "",
        "table.csv": "1,2",
    }
    assert_rows_equal(read_store_contents(store).drop("collection"), expected.items())
    input_df = read_input(spark, target, "page_store")
    assert_rows_equal(input_df.select("page_key", "html"), expected.items())
    files_after_repair = list_data_files(target)
    store.repair(fetches)
    assert files_after_import < files_after_repair == list_data_files(target)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_crawl_depths_match_reference_implementation(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    first_fetches_sql = """SELECT first(fetch_id ORDER BY fetched_at, fetch_id), url FROM crawl_pages
        WHERE status < 400 AND html <> '' GROUP BY url"""
    urls = dict(query_duckdb(input_dir, first_fetches_sql))
    edges = [
        (
            urls[fetch_id],
            href if href.startswith("http") else queries.SITE.prefix + href,
        )
        for fetch_id, _, href in query_duckdb(input_dir, sql.ALL_LINKS)
        if fetch_id in urls and href
    ]
    fetched_urls = set(urls.values())
    seeds = fetched_urls & {
        url for *_, url in query_duckdb(input_dir, sql.SEASON_SEED_URLS)
    }
    expected = [
        (url, depth, url in fetched_urls)
        for url, depth in brute_force.depths(edges, seeds).items()
    ]
    assert_rows_equal(queries.crawl_depth(spark, input_dir), expected)


@pytest.fixture(scope="module")
def box_scores(build):
    away = make_box_score_table(
        "away",
        "<tr><th>Starters",
        make_html_row(player="<b>O&#39;Neil</b>", mp="1:05", pts=" 7 "),
    )
    home = make_box_score_table(
        "home",
        make_html_row(player="Idle", reason="bench"),
        f"<!--{make_html_row(player='x', pts=50)}-->",
    )
    schedule = "".join(
        make_html_row(
            home="H",
            away_pts=7,
            home_pts=points,
            box=make_anchors("/team.html", *hrefs),
        )
        for points, *hrefs in [
            (0,),
            (0, "/boxscores/unknown.html"),
            (0, "/boxscores/ok.html"),
            (3, "/boxscores/cut.html"),
            (4, "/boxscores/cut.html", "/boxscores/ok.html"),
        ]
    )
    return build.pages(
        (
            "scores",
            "ok.html",
            None,
            f"<time datetime=2020-02-29><time datetime=x>{away}{home}</html>",
        ),
        (
            "scores",
            "cut.html",
            None,
            away
            + make_box_score_table(
                "home",
                make_html_row(pts=1),
                make_html_row(pts=2),
                make_html_row(pts="-"),
            )[:-4],
        ),
        (
            "scores",
            "twice.html",
            None,
            f"{make_box_score_table('away')}{make_box_score_table('home') * 2}</html>",
        ),
        ("standings", "s.html", None, f"<table>{schedule}"),
    )


def test_player_rows_are_numbered_across_both_tables(box_scores):
    player_stats = games.parse_player_stats(box_scores).filter("page_key = 'ok.html'")
    expected = [
        (1, "away", "away & co", "O'Neil", 65, 7),
        (2, "home", "home & co", "Idle", None, None),
    ]
    assert_rows_equal(
        player_stats.select(
            "line_no", "side", "team", "player", "seconds_played", "pts"
        ),
        expected,
    )


def test_load_games_quarantines_invalid_box_scores_and_is_idempotent(
    box_scores, target
):
    games.load_games(box_scores, target)
    output = games.load_games(box_scores, target)
    assert_rows_equal(
        output.read("games"),
        [("ok.html", "ok", date(2020, 2, 29), "away & co", "home & co", 7, 0, False)],
    )
    assert_rows_equal(
        output.read("quarantine"), [("cut.html", "cut_off"), ("twice.html", "no_box")]
    )


def test_reconciliation_assigns_each_verdict(box_scores):
    verdicts = ["unlinked", "not_stored", "unreadable", "match", "mismatch"]
    assert_rows_equal(
        games.reconcile_games(box_scores, SITE).select("game_no", "verdict"),
        enumerate(verdicts, start=1),
    )


def test_nested_tables_preserve_games_and_cell_text(build):
    def wrap_in_table(text):
        return f"<table><tr><td>{text}</td></tr></table>"

    link = make_anchors("/boxscores/g.html")
    schedule_rows = make_html_row(
        away=wrap_in_table("Owls"),
        away_pts=3,
        home="Elks",
        home_pts=wrap_in_table(4),
        box=link,
    )
    schedule_rows += make_html_row(home="Next")
    box_score = make_box_score_table(
        "away", make_html_row(player=wrap_in_table("Ann"), pts=3)
    ) + make_box_score_table("home", make_html_row(player="Bo", pts=4))
    pages = build.pages(
        ("standings", "s.html", None, wrap_in_table(f"<table>{schedule_rows}</table>")),
        ("scores", "g.html", None, box_score),
    )
    actual = games.schedule_games(pages).drop("page_key", "game_date")
    assert_rows_equal(
        actual, [(1, "Owls", "Elks", 3, 4), (2, None, "Next", None, None)]
    )
    assert_rows_equal(
        games.reconcile_games(pages, SITE).select("verdict"),
        [("match",), ("unlinked",)],
    )
    assert_rows_equal(
        games.parse_player_stats(pages).select("player", "pts"), [("Ann", 3), ("Bo", 4)]
    )


def test_each_stored_game_yields_one_result_or_a_rejection_reason(build):
    away = make_box_score_table(
        "away",
        make_html_row(player="A", pts=7, ast=1),
        make_html_row(player="B", pts=2, ast="-"),
    )
    page = f"<time datetime=1994-01-05>{away}{make_box_score_table('home', make_html_row(player='C', pts=4))}</html>"
    keys = ["g.html", "g.html?again", "cut.html"]
    pages = build.pages(
        (
            "standings",
            "AB_1994_games-may.html",
            None,
            make_anchors(*(f"/boxscores/{key}" for key in keys)),
        ),
        *(("scores", key, None, html) for key, html in zip(keys, (page, page, away))),
        ("scores", "19940706CD0.html", None, page.replace("01-05", "07-06")),
        ("scores", "unlisted.html", None, page.replace("01-05", "01-06")),
    )
    results_df, rejected_df = results.game_results(pages, SITE)
    assert results_df.schema.simpleString() == GAME_RESULTS_SCHEMA.simpleString()
    actual = results_df.select(
        "league", "season", "game_date", "away.pts", "away.ast", "home.pts", "home.stl"
    )
    expected_games = [("AB", 1994, date(1994, 1, 5)), ("CD", 1995, date(1994, 7, 6))]
    assert_rows_equal(actual, [(*game, 9, 1, 4, None) for game in expected_games])
    assert_rows_equal(
        rejected_df, [("cut.html", "cut_off"), ("unlisted.html", "no_league")]
    )
