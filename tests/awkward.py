"""Small synthetic input tables with a high density of edge cases.

Activity is skewed to a few users; values include nulls, ties and duplicates; timestamps have
fractional seconds, land on day, week and half-hour boundaries, and fall in a daylight saving gap.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyline.defaults import SITE_PREFIX
from tallyline.schemas import TEAM_STATISTICS
from tallyline.sources import exports
from tallyline.sources.inputs import INPUT_SCHEMAS

USERS = [None, -(2**63), 2**63 - 1, -1, 0, *[7] * 20, *range(10, 50)]
POSTS = [None, -5, *[1] * 5, *range(2, 10)]
DAYS = [
    "2023-09-30",
    "2023-10-01",
    "2023-11-05",
    "2023-11-07",
    "2023-11-08",
    "2023-12-18",
]
DAYS += [
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-03",
    "2024-01-09",
    "2024-01-10",
]
SECONDS = [
    0,
    0,
    0.25,
    1,
    1799.5,
    1800,
    1800.000001,
    3600,
    5400,
    9000,
    10800,
    85000,
    86399.999999,
]
PROFILES = {
    "gender": [None, 0, 1, 1, 2],
    "age": [None, None, -1, 9, 14, 60, 100],
    "os": [None, None, "", "Android", "iOS", "iOS ", "unknown", "Ｘ", "🏀"],
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    actions = [None, "View", "like ", *["view"] * 4, *["like"] * 3]
    feed = _generate_events(
        rng, post_id=POSTS, action=actions, source=[None, "", "ads", "ads", "Ads"]
    )
    fetches = _generate_fetches(rng)
    return {
        "feed_actions": feed,
        "message_actions": _generate_events(rng, receiver_id=USERS[:30]),
        "feed_export": _generate_export_lines(feed),
        "leagues": [{"league": "AAAA"}, {"league": "BBBB"}],
        "crawl_pages": fetches,
        "page_store": _generate_stored_pages(rng, fetches),
        "game_results": _generate_games(rng),
    }


def _generate_events(rng: random.Random, **column_values: list) -> list[dict]:
    rows = []
    for _ in range(700):
        row = {
            name: rng.choice(values)
            for name, values in {**PROFILES, **column_values}.items()
        }
        event_time = datetime.fromisoformat(rng.choice(DAYS)) + timedelta(
            0, rng.choice(SECONDS)
        )
        rows.append(
            {
                **row,
                "user_id": rng.choice(USERS),
                "time": rng.choice([event_time] * 20 + [None]),
            }
        )
    rows += rng.choices(rows, k=100) + rows[:1] * 50
    load_times = [
        datetime.fromisoformat(day) + timedelta(hours=h)
        for day in DAYS
        for h in (0, 11, 23)
    ]
    return [{**row, "loaded_at": rng.choice(load_times)} for row in rows]


def _generate_export_lines(feed: list[dict]) -> list[dict]:
    file_names = ["plain.tsv.gz", "_hidden.tsv", "a b+c%20:é.tsv"]
    lines = [
        "\t".join(
            r"\N" if row[name] is None else str(row[name])
            for name in exports.HEADER.split()
        )
        for row in feed[-200:]
    ]
    for day in ("0001-01-01", "1582-10-10", "1969-12-31", "9999-12-31"):
        lines.append(f"-1\t007\t\t{day} 23:59:59\t0\t0\t\t")
    lines += [exports.HEADER, "", " ", lines[0] + "\r", "x" + lines[0], lines[0] + "\t"]
    return [
        {"file_name": file_names[n % 3], "line_no": n + 1, "line": line}
        for n, line in enumerate(lines)
    ]


def _generate_fetches(rng: random.Random) -> list[dict]:
    index_paths = [
        f"/leagues/{code}_{year}_games.html"
        for code in ("AAAA", "CCCC")
        for year in (1993, 1994, 2000)
    ]
    schedule_paths = [
        f"{prefix}{path[:-5]}-{n}.html"
        for path in index_paths
        for prefix in ("", "/print")
        for n in "ab"
    ]
    box_score_paths = [
        f"/boxscores/{prefix}{n}.html{suffix}"
        for n in range(8)
        for prefix, suffix in (("", ""), ("pbp/", ""), ("", "?v"))
    ]
    paths = [*index_paths, *schedule_paths, *box_score_paths, "/", "/boxscores/0.html/"]

    def make_link() -> str:
        href = rng.choice(["", "", SITE_PREFIX]) + rng.choice([*paths, ""])
        return f'<a href="{href}">x</a>'

    def make_cells(*stats: str) -> str:
        return "".join(
            f'<td data-stat="{stat}">{rng.choice("1111-")}</td>' for stat in stats
        )

    def make_box_score(side: str) -> str:
        player_row = f"<tr>{make_cells('player', 'pts')}</tr>"
        return f'<table class="box" data-side="{side}" data-team="A &amp; B">{player_row}</table>'

    def make_page() -> str:
        menu = f'<div class="filter">{make_link()}<div>{make_link()}</div>{make_link()}{make_link()}</div>'
        schedule_rows = "".join(
            f"<tr>{make_cells('home', 'home_pts', 'away_pts')}{make_link()}</tr>"
            for _ in range(4)
        )
        box_scores = make_box_score("away") + make_box_score(
            rng.choice(["home", "home", "away"])
        )
        return f"<html>{menu}<table>{schedule_rows}</table>{box_scores}{rng.choice(['</html>'] * 2 + [''])}"

    return [
        {
            "fetch_id": fetch_id,
            "url": SITE_PREFIX + rng.choice(paths + index_paths * 3),
            "status": rng.choice([200, 200, 200, 399, 400, None]),
            "html": rng.choice([make_page()] * 6 + ["", " ", None]),
            "fetched_at": datetime(2024, 1, rng.choice([2, 5, 9])),
        }
        for fetch_id in range(160)
    ]


def _generate_stored_pages(rng: random.Random, fetches: list[dict]) -> list[dict]:
    pages = {}
    for fetch in rng.sample(fetches, 40):
        store_key = (
            "scores" if "boxscore" in fetch["url"] else "standings",
            fetch["url"].split("/")[-1],
        )
        pages[store_key] = {
            "url": rng.choice([fetch["url"], None]),
            "html": fetch["html"] or "",
        }
    pages["", "stray.html"] = {"url": SITE_PREFIX + "/", "html": ""}
    return [
        {"collection": name, "page_key": key, **page}
        for (name, key), page in pages.items()
    ]


def _generate_games(rng: random.Random) -> list[dict]:
    def make_team_stats() -> dict | None:
        stats = {name: rng.choice([None, *range(9)]) for name in TEAM_STATISTICS}
        return rng.choice([stats] * 20 + [None])

    return [
        {
            "game_id": game_id,
            "league": rng.choice(["AAAA", "AAAA", "BBBB"]),
            "season": (season := rng.randrange(2020, 2024)),
            "game_date": date(season, 1, rng.choice([1, 2, 2, 2, 3, 9])),
            "home_team_id": rng.choice([1, 1, 2, 3]) + game_id % 2 * 10,
            "away_team_id": rng.choice([1, 2, 3, 4]) + game_id % 2 * 10,
            "home": make_team_stats(),
            "away": make_team_stats(),
        }
        for game_id in range(500)
    ]
