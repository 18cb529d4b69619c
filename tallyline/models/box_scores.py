"""End-to-end prediction pipeline, from archived box-score pages to backtested win models."""

from pyspark.sql import DataFrame

from tallyline.collector import results
from tallyline.models import wins
from tallyline.models.results import filter_decided_games
from tallyline.plans.lineage import Workspace
from tallyline.plans.parallelism import ensure_min_parallelism
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication


def parse_and_backtest(pages: DataFrame, output_path: str) -> Publication:
    """Parse the pages and backtest the win model on the latest record of each game.

    Writes ``games`` (all statistics for both teams), ``quarantine`` (invalid pages with a
    rejection reason), ``predictions``, ``quality`` and each season's model to ``output_path``.
    """
    with Workspace() as workspace:
        parsed_pages = workspace.stage(
            results.with_league_and_season(
                ensure_min_parallelism(enforce_input_schema(pages, "box_score_archive"))
            )
        )
        valid_pages = parsed_pages.filter(results.rejection_reason().isNull())
        games = workspace.stage(results.deduplicate_games(valid_pages, "page_id"))
        backtest = wins.backtest_seasons(
            filter_decided_games(games), f"{output_path}/models"
        )
        predictions = games.select("game_id", *results.GAME_KEYS).join(
            backtest["predictions"], "game_id"
        )
        return Publication(pages.sparkSession, output_path).write(
            {
                "games": games,
                "quarantine": parsed_pages.select(
                    "page_id", "page_key", results.rejection_reason()
                ).dropna(),
                "predictions": predictions.drop("game_id"),
                "quality": backtest["quality"],
            }
        )
