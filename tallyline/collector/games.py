"""Parse games and player statistics from stored schedules and box scores.

Cells are identified by their ``data-stat`` attribute. Unparseable values become null, so a
malformed page never fails a job. Each page is parsed within its own row, without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.collector.frontier import filter_by_collection
from tallyline.collector.site import (
    BOX_SCORES_COLLECTION,
    HTML_END_TAG,
    HTML_EXTENSION,
    SCHEDULES_COLLECTION,
    SiteConfig,
)
from tallyline.functions import html
from tallyline.functions.text import (
    contains_any,
    parse_clock_seconds,
    parse_count,
    parse_date,
)
from tallyline.functions.urls import page_key
from tallyline.operators.joins import salted_lookup_join
from tallyline.plans.lineage import checkpoint_dataframe, staged
from tallyline.schemas import TEAM_STATISTICS
from tallyline.sources.publications import Publication

SIDES = ("away", "home")
PLAYER_STATISTICS = ("fg", "fga", "fg3", "ft", "reb", "ast", "tov", "pts")


def _cell_name(cell: Column) -> Column:
    return html.raw_attribute(cell, "data-stat")


def _parse_records(
    rows: Column, required_cell: str, extra_fields: Callable[[Column], Sequence[Column]]
) -> Column:
    """Parse rows containing ``required_cell`` into structs of ``names``, ``cells`` and extra fields."""

    def parse_row(row: Column) -> Column:
        return html.let(
            html.cells(row),
            lambda cells: F.struct(
                F.transform(cells, _cell_name).alias("names"),
                cells.alias("cells"),
                *extra_fields(row),
            ),
        )

    records = F.transform(rows, parse_row)
    return F.filter(
        records, lambda record: F.array_contains(record["names"], required_cell)
    )


def _explode_records(pages: DataFrame, records: Column, position_col: str) -> DataFrame:
    """Explode records into rows, numbered from 1 within each page."""
    rows = pages.select("page_key", F.posexplode(records).alias("place", "record"))
    rows = rows.select("page_key", (F.col("place") + 1).alias(position_col), "record.*")
    return rows.withColumn("texts", F.transform("cells", html.text))


def _cell_text(name: str) -> Column:
    """Return the text of the record's first cell with this name, or null if there is none."""
    return F.get("texts", (F.array_position("names", name) - 1).cast("int"))


def _parse_listed_games(
    store: DataFrame, extra_fields: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    schedules = filter_by_collection(store, SCHEDULES_COLLECTION).filter(
        F.col("page_key").contains(HTML_EXTENSION)
    )
    return _explode_records(
        schedules,
        _parse_records(html.rows(F.col("html")), "home", extra_fields),
        "game_no",
    )


def schedule_games(store: DataFrame) -> DataFrame:
    """Parse stored schedules into one row per listed game, including postponed and duplicate games."""
    return _parse_listed_games(store, lambda row: []).select(
        "page_key",
        "game_no",
        parse_date(_cell_text("date")).alias("game_date"),
        *(_cell_text(side).alias(f"{side}_team") for side in SIDES),
        *(
            parse_count(_cell_text(f"{side}_pts")).alias(f"{side}_pts")
            for side in SIDES
        ),
    )


def _extract_tables() -> Column:
    """Extract a page's tables as structs of ``markup``, ``side``, ``team`` and ``is_box``."""
    return F.transform(
        html.tables(F.col("html")),
        lambda table: F.struct(
            table.alias("markup"),
            html.attribute(table, "data-side").alias("side"),
            html.attribute(table, "data-team").alias("team"),
            html.has_class(table, "box").alias("is_box"),
        ),
    )


def _extract_box_tables() -> Column:
    return F.filter(_extract_tables(), lambda table: table["is_box"])


def parse_player_stats(store: DataFrame) -> DataFrame:
    """Parse one typed row per player and stored box score. Stats are null if they did not play."""

    def parse_player_rows(table: Column) -> Column:
        team_fields = [table[name].alias(name) for name in ("side", "team")]
        return _parse_records(
            html.direct_rows(table["markup"]), "player", lambda row: team_fields
        )

    players = F.flatten(F.transform(_extract_box_tables(), parse_player_rows))
    return _explode_records(
        filter_by_collection(store, BOX_SCORES_COLLECTION), players, "line_no"
    ).select(
        "page_key",
        "line_no",
        "side",
        "team",
        _cell_text("player").alias("player"),
        parse_clock_seconds(_cell_text("mp")).alias("seconds_played"),
        *(parse_count(_cell_text(name)).alias(name) for name in PLAYER_STATISTICS),
    )


def _filter_by_side(tables: Column | str, side: str) -> Column:
    return F.filter(tables, lambda table: table["side"] == side)


def _sum_statistics(tables: Column, statistics: Sequence[str]) -> Column:
    """Sum each statistic across the tables into a struct. A total is null if no cell parses."""

    def parse_cell(cell: Column) -> Column:
        def build_entry(name: Column) -> Column:
            value = F.when(
                name.isin(*statistics), html.let(html.text(cell), parse_count)
            )
            return F.struct(name.alias("name"), value.alias("number"))

        return html.let(_cell_name(cell), build_entry)

    def sum_statistic(entries: Column, name: str) -> Column:
        values = F.filter(entries, lambda entry: entry["name"] == name)["number"]
        initial_value = F.lit(None).cast("long")
        return F.aggregate(
            values, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
        )

    cells = F.flatten(F.transform(tables, lambda table: html.cells(table["markup"])))
    return html.let(
        F.transform(
            F.filter(cells, lambda cell: contains_any(cell, statistics)), parse_cell
        ),
        lambda entries: F.struct(
            *(sum_statistic(entries, name).alias(name) for name in statistics)
        ),
    )


def parse_box_scores(
    pages: DataFrame, statistics: Sequence[str] = TEAM_STATISTICS
) -> DataFrame:
    """Replace each page's ``html`` with a parse ``status`` and game columns, null unless ``ok``.

    The game columns are ``game_date``, ``away_team``, ``home_team``, and the team totals in
    ``away`` and ``home``. The status is ``cut_off`` if the closing HTML tag is missing, and
    ``no_box`` unless the page has exactly one box table for each side.
    """
    away_tables, home_tables = (_filter_by_side("boxes", side) for side in SIDES)
    has_one_table_per_side = (F.size(away_tables) == 1) & (F.size(home_tables) == 1)
    status = (
        F.when(~F.col("complete"), "cut_off")
        .when(has_one_table_per_side, "ok")
        .otherwise("no_box")
    )
    game_columns = {
        "game_date": parse_date(F.col("day")),
        "away_team": F.get(away_tables, 0)["team"],
        "home_team": F.get(home_tables, 0)["team"],
        "away": _sum_statistics(away_tables, statistics),
        "home": _sum_statistics(home_tables, statistics),
    }
    passthrough_columns = pages.drop("html").columns
    return pages.select(
        *passthrough_columns,
        F.col("html").contains(HTML_END_TAG).alias("complete"),
        # Exploding makes Spark extract the tables once per page instead of once per reference.
        F.explode(F.array(_extract_box_tables())).alias("boxes"),
        html.attribute(html.first_opening_tag(F.col("html"), "time"), "datetime").alias(
            "day"
        ),
    ).select(
        *passthrough_columns,
        status.alias("status"),
        *(
            F.when(status == "ok", value).alias(name)
            for name, value in game_columns.items()
        ),
    )


def parse_box_score_games(store: DataFrame) -> DataFrame:
    """Return one row per stored box score, with teams and score when ``status`` is ``ok``."""
    pages = parse_box_scores(
        filter_by_collection(store, BOX_SCORES_COLLECTION).select("page_key", "html"),
        ["pts"],
    )
    points_columns = {
        f"{side}_pts": F.when(
            F.col("status") == "ok", F.coalesce(f"{side}.pts", F.lit(0))
        )
        for side in SIDES
    }
    game_scores = pages.withColumns(points_columns).drop(*SIDES)
    return game_scores.withColumn("home_won", F.col("home_pts") > F.col("away_pts"))


def load_games(store: DataFrame, output_path: str) -> Publication:
    """Rebuild ``games`` from the stored box scores and write invalid pages to ``quarantine``."""
    is_ok = F.col("status") == "ok"
    with staged(parse_box_score_games(store)) as pages:
        return Publication(store.sparkSession, output_path).write(
            {
                "games": pages.filter(is_ok),
                "quarantine": pages.filter(~is_ok).select("page_key", "status"),
            }
        )


def reconcile_games(store: DataFrame, site: SiteConfig) -> DataFrame:
    """Reconcile each game's schedule score with its linked box score.

    The ``verdict`` is the first of these that applies: ``unlinked``, ``not_stored``,
    ``unreadable`` (any of the four scores is missing), ``match``, ``mismatch``.
    """

    def extract_box_key(row: Column) -> list[Column]:
        hrefs = html.hrefs(html.opening_tags(row, "a"))
        return [
            page_key(F.get(F.filter(hrefs, site.is_box_score_link), 0)).alias("box_key")
        ]

    listed_games = _parse_listed_games(store, extract_box_key).select(
        "page_key",
        "game_no",
        "box_key",
        *(parse_count(_cell_text(f"{side}_pts")).alias(side) for side in SIDES),
    )
    box_scores = filter_by_collection(store, BOX_SCORES_COLLECTION).withColumn(
        "tables", _extract_tables()
    )
    box_scores = box_scores.select(
        F.col("page_key").alias("box_key"),
        F.lit(True).alias("stored"),
        *(
            _sum_statistics(_filter_by_side("tables", side), ["pts"])["pts"].alias(
                f"box_{side}"
            )
            for side in SIDES
        ),
    )
    away_matches, home_matches = (F.col(side) == F.col(f"box_{side}") for side in SIDES)
    verdict = (
        F.when(F.isnull("box_key"), "unlinked")
        .when(F.isnull("stored"), "not_stored")
        .when(away_matches.isNull() | home_matches.isNull(), "unreadable")
        .when(away_matches & home_matches, "match")
        .otherwise("mismatch")
    )
    joined = salted_lookup_join(
        checkpoint_dataframe(listed_games), box_scores, "box_key", "left"
    )
    return joined.select("page_key", "game_no", "box_key", verdict.alias("verdict"))
