"""DuckDB SQL reference implementations of the collector queries over the input tables.

Tests compare the Spark results against these independent definitions. The regexes cover the
markup used by the target site; markup edge cases are tested against an HTML parser.
"""

from tallyline.defaults import SITE_PREFIX

_VISIBLE_HTML = "regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g')"
_ANCHOR_PATTERN = r"""'(?i)<a\b(?:"[^"]*"|[^>])*>'"""
_USABLE_FETCHES = """(SELECT *, split_part(url, '/', -1) AS page_key FROM crawl_pages
    WHERE status < 400 AND length(html) > 0)"""
_FIRST_FETCHES = f"""(SELECT * FROM {_USABLE_FETCHES}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) = 1)"""
_SCORES = "(SELECT * FROM page_store WHERE collection = 'scores')"
_SCHEDULES = "(SELECT * FROM page_store WHERE collection = 'standings' AND page_key LIKE '%.html%')"
_YEAR_FILTER = """page_key LIKE '%.html%'
    AND regexp_matches(page_key, '1994|1995|2008|2009|2014|2017')"""


def _decode_entities(text: str) -> str:
    return f"replace(replace({text}, '&#39;', ''''), '&amp;', '&')"


def _href(tag: str) -> str:
    value = rf"""regexp_extract_all({tag}, '(?i)\shref=["'']?([^"''\s>]*)', 1)[1]"""
    return _decode_entities(value)


def _is_box_score(url: str) -> str:
    return f"({url} LIKE '%boxscore%' AND {url} LIKE '%.html%')"


def _unnest_with_position(
    pages: str, array_expr: str, value_col: str, position_col: str
) -> str:
    return f"""(SELECT * EXCLUDE (pieces), unnest(pieces) AS {value_col},
        generate_subscripts(pieces, 1)::INT AS {position_col}
        FROM (SELECT *, {array_expr} AS pieces FROM {pages}))"""


def _links(pages: str) -> str:
    anchors = _unnest_with_position(
        pages,
        f"regexp_extract_all({_VISIBLE_HTML}, {_ANCHOR_PATTERN})",
        "tag",
        "link_no",
    )
    return f"(SELECT * EXCLUDE (html), {_href('tag')} AS href FROM {anchors})"


def _menu_links(pages: str) -> str:
    tags = _unnest_with_position(
        pages,
        f"regexp_extract_all({_VISIBLE_HTML}, {_ANCHOR_PATTERN} || '|</?div[^>]*>')",
        "tag",
        "place",
    )
    return f"""(
    WITH tags AS (
        SELECT fetch_id, page_key, tag, place, sum((tag LIKE '<div%')::INT - (tag = '</div>')::INT)
            OVER (PARTITION BY fetch_id ORDER BY place) AS depth FROM {tags}),
    menus AS (
        SELECT o.fetch_id, o.place AS opens, min(c.place) AS closes
        FROM tags o LEFT JOIN tags c
            ON c.fetch_id = o.fetch_id AND c.place > o.place AND c.depth < o.depth
        WHERE regexp_matches(o.tag, '<div class="([^"]* )?filter[ "]') GROUP BY 1, 2)
    SELECT fetch_id, page_key, {_href("tag")} AS href,
        row_number() OVER (PARTITION BY fetch_id ORDER BY place)::INT AS link_no
    FROM tags SEMI JOIN menus m
        ON m.fetch_id = tags.fetch_id AND place BETWEEN opens AND coalesce(closes, place)
    WHERE tag ILIKE '<a%')"""


def _resolve_links(links: str) -> str:
    url = f"if(regexp_matches(href, '^https?://'), href, '{SITE_PREFIX}' || href)"
    return f"""(SELECT *, {url} AS target, split_part(target, '/', -1) AS target_key
        FROM {links} WHERE href <> '')"""


def _first_unstored_targets(targets: str, collection: str) -> str:
    return f"""SELECT target_key AS page_key, first(target ORDER BY t.page_key, link_no) AS url
    FROM {targets} t WHERE target_key <> ''
        AND target_key NOT IN (SELECT page_key FROM page_store WHERE collection = '{collection}')
    GROUP BY 1"""


def _box_score_targets(schedules: str) -> str:
    links = _links(f"(SELECT * FROM {schedules} WHERE {_YEAR_FILTER})")
    return f"(SELECT * FROM {_resolve_links(links)} WHERE {_is_box_score('href')})"


def _cell_text(name: str) -> str:
    pattern = f'(?s)<t[dh] data-stat="{name}"[^>]*>(.*?)(?:</t[dh]>|<[^>]*$|$)'
    inner_html = f"regexp_extract_all(line, '{pattern}', 1)[1]"
    return f"""trim({_decode_entities(f"regexp_replace({inner_html}, '<[^>]*>', '', 'g')")}, E' \\t\\n\\r')"""


def _cell_int(name: str) -> str:
    return f"try_cast(regexp_extract({_cell_text(name)}, '^[0-9]{{1,9}}$') AS INT)"


def _table_rows(pages: str, markup: str) -> str:
    return _unnest_with_position(
        pages, f"regexp_extract_all({markup}, '(?s)<tr.*?(?:</tr>|$)')", "line", "place"
    )


_TABLES = f"""(
    SELECT page_key, box, table_no, regexp_extract(box, 'data-side="([^"]*)"', 1) AS side,
        {_decode_entities('''regexp_extract(box, 'data-team="([^"]*)"', 1)''')} AS team
    FROM {_unnest_with_position(_SCORES, f"string_split({_VISIBLE_HTML}, '<table ')", "box", "table_no")}
    WHERE box LIKE 'class="box"%')"""
_TABLE_POINTS = f"""(
    SELECT page_key, side, sum({_cell_int("pts")})::BIGINT AS pts FROM {_table_rows(_TABLES, "box")}
    GROUP BY 1, 2)"""
_LISTED_GAMES = f"""(
    SELECT page_key, line, row_number() OVER (PARTITION BY page_key ORDER BY place)::INT AS game_no
    FROM {_table_rows(_SCHEDULES, _VISIBLE_HTML)} WHERE {_cell_text("home")} IS NOT NULL)"""
_EXISTING_PAGES = """
SELECT collection, page_key, url, length(html) AS html_chars, false AS is_new FROM page_store"""

SEASON_SEED_URLS = f"""
SELECT *, '{SITE_PREFIX}/leagues/' || league || '_' || season || '_games.html' AS url
FROM (SELECT league, unnest(range(1994, 2024))::INT AS season FROM leagues)"""

_SEASON_INDEX_PAGES = (
    f"(SELECT * FROM {_FIRST_FETCHES} SEMI JOIN ({SEASON_SEED_URLS}) USING (url))"
)

USABLE_PAGES = (
    f"SELECT fetch_id, url, page_key, length(html) AS html_chars FROM {_USABLE_FETCHES}"
)

FETCH_RETRY_QUEUE = f"""
SELECT url, count(*) AS attempts, min(fetched_at) AS first_tried_at,
    max(fetched_at) AS last_tried_at,
    last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM crawl_pages ANTI JOIN {_USABLE_FETCHES} USING (url) GROUP BY 1"""

PAGE_KEY_COLLISIONS = f"""
SELECT page_key, count(DISTINCT url) AS urls, count(DISTINCT html) AS versions,
    first(url ORDER BY fetched_at, fetch_id) AS first_url
FROM {_USABLE_FETCHES} WHERE page_key <> '' GROUP BY 1 HAVING urls > 1"""

ALL_LINKS = f"SELECT fetch_id, link_no, href FROM {_links(_USABLE_FETCHES)}"

MENU_LINKS = f"SELECT fetch_id, link_no, href FROM {_menu_links(_USABLE_FETCHES)}"

SCHEDULE_FRONTIER = _first_unstored_targets(
    _resolve_links(_menu_links(_SEASON_INDEX_PAGES)), "standings"
)

BOX_SCORE_FRONTIER = _first_unstored_targets(_box_score_targets(_SCHEDULES), "scores")

COLLECTION_PROGRESS = rf"""
WITH schedules AS (
    SELECT split_part(page_key, '_', 1) AS league, split_part(page_key, '_', 2)::INT AS season, html
    FROM {_SCHEDULES} WHERE regexp_full_match(page_key, '[A-Z]+_[0-9]{{4}}_games.*\.html')),
keys AS (
    SELECT DISTINCT league, season, split_part(href, '/', -1) AS page_key FROM {_links("schedules")}
    WHERE {_is_box_score("href")} AND href NOT LIKE '%/')
SELECT league, season, schedules, count(page_key) AS linked, count(s.collection) AS stored,
    count(s.collection) / nullif(count(page_key), 0) AS share
FROM (SELECT league, season, count(*) AS schedules FROM schedules GROUP BY 1, 2)
LEFT JOIN keys USING (league, season) LEFT JOIN {_SCORES} s USING (page_key) GROUP BY 1, 2, 3"""

STORED_PAGE_COUNTS = """
SELECT collection, count(*) AS pages, count(*) FILTER (html = '') AS empty_pages,
    sum(strlen(html))::BIGINT AS size_bytes
FROM page_store GROUP BY 1"""

PAGE_STORE_SINK = f"""
{_EXISTING_PAGES} UNION ALL (
SELECT 'scores', page_key, url, length(html), true FROM {_USABLE_FETCHES} u ANTI JOIN {_SCORES}
    USING (page_key)
WHERE {_is_box_score("url")} AND page_key <> ''
QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY fetched_at, fetch_id) = 1)"""

PAGE_STORE_REPAIR = f"""
SELECT collection, s.page_key, coalesce(f.url, s.url) AS url,
    length(coalesce(f.html, s.html)) AS html_chars,
    CASE WHEN f.url IS NOT NULL THEN 'repaired' WHEN damaged THEN 'damaged' ELSE 'intact' END
        AS outcome
FROM (SELECT *, page_key LIKE '%.html%' AND html NOT LIKE '%</html>%' AS damaged FROM page_store) s
LEFT JOIN (SELECT * FROM {_USABLE_FETCHES} WHERE html LIKE '%</html>%') f
    ON damaged AND if(s.url IS NULL, s.page_key = f.page_key, s.url = f.url)
QUALIFY row_number() OVER (
    PARTITION BY collection, s.page_key ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

PAGE_COLLECTION_RUN = f"""
WITH fetched AS (SELECT url, html FROM {_FIRST_FETCHES}),
menu AS (SELECT * FROM {_resolve_links(_menu_links(_SEASON_INDEX_PAGES))} WHERE target IN (SELECT url FROM fetched)),
new_schedules AS (SELECT * FROM ({_first_unstored_targets("menu", "standings")}) JOIN fetched USING (url)),
schedules AS (SELECT page_key, html FROM new_schedules UNION ALL SELECT page_key, html
    FROM {_SCHEDULES}),
linked AS (SELECT * FROM {_box_score_targets("schedules")}
    WHERE target IN (SELECT url FROM fetched))
{_EXISTING_PAGES}
UNION ALL SELECT 'standings', page_key, url, length(html), true FROM new_schedules
UNION ALL SELECT 'scores', page_key, url, length(html), true
FROM ({_first_unstored_targets("linked", "scores")}) JOIN fetched USING (url)"""

COLLECTION_WANTED_URLS = f"""
WITH stored AS ({PAGE_COLLECTION_RUN}),
all_schedules AS (
    SELECT page_key, html FROM {_SCHEDULES} UNION ALL
    SELECT s.page_key, html FROM stored s JOIN {_FIRST_FETCHES} USING (url)
    WHERE is_new AND collection = 'standings'),
targets AS (
    SELECT 'standings' AS collection, target AS url, target_key AS page_key
    FROM {_resolve_links(_menu_links(_SEASON_INDEX_PAGES))}
    UNION SELECT 'scores', target, target_key FROM {_box_score_targets("all_schedules")})
SELECT collection, url FROM targets ANTI JOIN stored USING (collection, page_key)
WHERE page_key <> ''
UNION ALL SELECT NULL, url FROM ({SEASON_SEED_URLS}) ANTI JOIN {_USABLE_FETCHES} USING (url)"""

SCHEDULE_GAMES = f"""
SELECT page_key, game_no, try_cast({_cell_text("date")} AS DATE) AS game_date,
    {_cell_text("away")} AS away_team,
    {_cell_text("home")} AS home_team, {_cell_int("away_pts")} AS away_pts, {_cell_int("home_pts")}
        AS home_pts
FROM {_LISTED_GAMES}"""

BOX_SCORE_PLAYERS = f"""
SELECT page_key, row_number() OVER (PARTITION BY page_key ORDER BY table_no, place)::INT AS line_no,
    side, team, player,
    if(regexp_full_match(mp, '[0-9]{{1,3}}:[0-9]{{2}}'), mp[:-4]::INT * 60 + mp[-2:]::INT, NULL)
        AS seconds_played,
    {", ".join(f"{_cell_int(name)} AS {name}" for name in "fg fga fg3 ft reb ast tov pts".split())}
FROM (SELECT *, {_cell_text("player")} AS player, {_cell_text("mp")} AS mp FROM {_table_rows(_TABLES, "box")})
WHERE player IS NOT NULL"""

BOX_SCORE_GAMES = f"""
WITH teams AS (
    SELECT page_key, side, min(team) AS team, coalesce(min(pts), 0) AS pts
    FROM {_TABLES} LEFT JOIN {_TABLE_POINTS} USING (page_key, side)
    GROUP BY 1, 2 HAVING count(*) = 1),
games AS (
    SELECT page_key, try_cast(regexp_extract(html, '<time datetime="([^"]*)"',
        1) AS DATE) AS game_date,
        a.team AS away_team, h.team AS home_team, a.pts AS away_pts, h.pts AS home_pts,
        h.pts > a.pts AS home_won
    FROM {_SCORES} JOIN teams a USING (page_key) JOIN teams h USING (page_key)
    WHERE a.side = 'away' AND h.side = 'home' AND html LIKE '%</html>%')
SELECT page_key, CASE WHEN html NOT LIKE '%</html>%' THEN 'cut_off'
    WHEN home_won IS NULL THEN 'no_box'
    ELSE 'ok' END AS status, games.* EXCLUDE (page_key)
FROM {_SCORES} LEFT JOIN games USING (page_key)"""

SCHEDULE_BOX_RECONCILE = f"""
WITH listed AS (
    SELECT page_key, game_no, {_cell_int("away_pts")} AS away, {_cell_int("home_pts")} AS home,
        [split_part({_href("tag")}, '/', -1) FOR tag IN regexp_extract_all(line, {_ANCHOR_PATTERN})
            IF {_is_box_score(_href("tag"))}][1] AS box_key
    FROM {_LISTED_GAMES})
SELECT listed.page_key, game_no, box_key,
    CASE WHEN box_key IS NULL THEN 'unlinked'
        WHEN box_key NOT IN (SELECT page_key FROM {_SCORES}) THEN 'not_stored'
        WHEN a.pts + h.pts + away + home IS NULL THEN 'unreadable'
        WHEN a.pts = away AND h.pts = home THEN 'match' ELSE 'mismatch' END AS verdict
FROM listed LEFT JOIN {_TABLE_POINTS} a ON a.page_key = box_key AND a.side = 'away'
LEFT JOIN {_TABLE_POINTS} h ON h.page_key = box_key AND h.side = 'home'"""
