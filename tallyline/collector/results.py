"""Convert collected box-score pages into the game results table used by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.collector import frontier, games
from tallyline.collector.site import BOX_SCORES_COLLECTION, SiteConfig
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.schemas import GAME_RESULTS_SCHEMA, TEAM_TOTALS_SCHEMA

GAME_KEYS = ["league", "game_date", "home_team", "away_team"]
FIRST_MONTH_OF_SEASON = 7

_LEAGUE_KEY_PATTERN = r"\A[0-9]{8}([A-Z]+)"


def with_league_and_season(pages: DataFrame) -> DataFrame:
    """Parse box scores, deriving ``league`` from the page key and ``season`` from the game date.

    A key starts with eight digits followed by the league code. Seasons are labeled by end year.
    """
    league = F.nullif(F.regexp_extract("page_key", _LEAGUE_KEY_PATTERN, 1), F.lit(""))
    season = F.year("game_date") + (F.month("game_date") >= FIRST_MONTH_OF_SEASON).cast(
        "int"
    )
    return games.parse_box_scores(pages).withColumns(
        {"league": league, "season": season}
    )


def rejection_reason() -> Column:
    """Return the rejection ``reason`` for a row from ``with_league_and_season``, or null if valid."""
    has_team_names = (F.col("home_team") != "") & (F.col("away_team") != "")
    return (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.isnull("game_date"), "no_date")
        .when(~F.coalesce(has_team_names, F.lit(False)), "no_team")
        .when(F.isnull("league"), "no_league")
        .alias("reason")
    )


def deduplicate_games(valid_pages: DataFrame, order_col: str) -> DataFrame:
    """Keep one row per game, taken from the page with the highest ``order_col`` value.

    Team and game IDs are hashes of their natural keys.
    """
    selected_page = F.max_by(
        F.struct(order_col, "season", *games.SIDES), order_col
    ).alias("page")
    team_ids = {
        f"{side}_team_id": F.xxhash64("league", f"{side}_team") for side in games.SIDES
    }
    deduplicated = (
        valid_pages.groupBy(*GAME_KEYS).agg(selected_page).select(*GAME_KEYS, "page.*")
    )
    return deduplicated.withColumns({"game_id": F.xxhash64(*GAME_KEYS), **team_ids})


def game_results(store: DataFrame, site: SiteConfig) -> tuple[DataFrame, DataFrame]:
    """Return the collected games in the ``game_results`` input schema, and the rejected pages.

    Each box score is parsed once. If its key has no league code, the league comes from a stored
    schedule that links to it. Rejected pages are listed by ``page_key`` with their ``reason``.
    """
    pages = with_league_and_season(
        frontier.filter_by_collection(store, BOX_SCORES_COLLECTION).select(
            "page_key", "html"
        )
    )
    links_by_page_key = frontier.find_linked_box_scores(store, site).groupBy("page_key")
    pages = pages.join(
        links_by_page_key.agg(F.min("league").alias("listed_in")), "page_key", "left"
    )
    pages = checkpoint_dataframe(
        pages.withColumn("league", F.coalesce("league", "listed_in"))
    )
    game_results = deduplicate_games(
        pages.filter(rejection_reason().isNull()), "page_key"
    )
    game_results = game_results.withColumns(
        {side: F.col(side).try_cast(TEAM_TOTALS_SCHEMA) for side in games.SIDES}
    )
    return (
        game_results.select(*GAME_RESULTS_SCHEMA.names),
        pages.select("page_key", rejection_reason()).dropna(),
    )
