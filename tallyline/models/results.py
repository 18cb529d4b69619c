"""Prepare ``game_results`` rows for feature computation by adding a ``home_won`` label."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import day_literal


def filter_decided_games(games: DataFrame) -> DataFrame:
    """Keep games with a winner (both scores are non-null and differ) and add ``home_won``."""
    home_points = F.col("home.pts")
    away_points = F.col("away.pts")
    return games.filter(home_points != away_points).withColumn(
        "home_won", home_points > away_points
    )


def get_games_as_of(games: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot at the start of ``as_of_date``: past results and unscored upcoming games.

    All upcoming games are dated ``as_of_date``, so each gets its teams' latest features and none
    affects another.
    """
    is_past = F.col("game_date") < day_literal(as_of_date)
    upcoming_games = (
        games.filter(~is_past)
        .drop("home", "away")
        .withColumn("game_date", day_literal(as_of_date))
    )
    return filter_decided_games(games.filter(is_past)).unionByName(
        upcoming_games, allowMissingColumns=True
    )
