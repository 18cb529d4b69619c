"""Rolling pre-game team features, computed only from results on earlier dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.schemas import TEAM_STATISTICS

ROLLING_WINDOW_GAMES = 10

_TEAM_DAY_KEYS = ["team_id", "season", "game_date"]


def unpivot_team_games(results: DataFrame) -> DataFrame:
    """Unpivot each game to one row per ``side``, with its totals, ``margin`` and ``won`` flag."""

    def build_side_struct(side: str, opponent: str) -> Column:
        margin = F.col(f"{side}.pts").cast("long") - F.col(f"{opponent}.pts")
        return F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_team_id").alias("team_id"),
            (margin > 0).alias("won"),
            margin.alias("margin"),
            *(F.col(f"{side}.{name}").alias(name) for name in TEAM_STATISTICS),
        )

    side_structs = F.array(
        build_side_struct("home", "away"), build_side_struct("away", "home")
    )
    return results.select(
        "game_id", "league", "season", "game_date", F.inline(side_structs)
    )


def compute_rolling_predictors(
    results: DataFrame,
    history: int = ROLLING_WINDOW_GAMES,
    statistics: Sequence[str] = TEAM_STATISTICS,
    of_last_game: Sequence[str] = (),
) -> DataFrame:
    """For each game and side, average the team's previous ``history`` games in the same season.

    For each statistic in ``of_last_game``, the previous game's value is added as ``last_<name>``.

    A team's games on the same date share one history, and only that date's last games can fall in
    a later window. Features are therefore computed once per team and date, using at most
    ``history`` games per date, so a team's rows per task are bounded by the number of dates.
    """
    team_games = unpivot_team_games(results)
    team_day_window = Window.partitionBy(*_TEAM_DAY_KEYS).orderBy(
        F.desc("game_id"), F.desc("side")
    )
    latest_daily_games = team_games.withColumn(
        "from_end", F.row_number().over(team_day_window)
    )
    latest_daily_games = latest_daily_games.filter(F.col("from_end") <= history)

    season_window = Window.partitionBy("team_id", "season").orderBy(
        "game_date", F.desc("from_end")
    )
    rolling_window = season_window.rowsBetween(-history, -1)
    rolling_stats = latest_daily_games.select(
        *_TEAM_DAY_KEYS,
        F.lag("game_date").over(season_window).alias("previous_date"),
        F.count("*").over(rolling_window).cast("int").alias("prior_games"),
        F.avg(F.col("won").cast("int")).over(rolling_window).alias("win_share"),
        *(F.avg(name).over(rolling_window).alias(f"avg_{name}") for name in statistics),
        *(
            F.lag(name).over(season_window).cast("double").alias(f"last_{name}")
            for name in of_last_game
        ),
    )
    start_of_day_stats = rolling_stats.filter(
        ~F.equal_null("previous_date", "game_date")
    ).drop("previous_date")
    base_columns = [
        "game_id",
        "league",
        "season",
        "game_date",
        "side",
        "team_id",
        "won",
    ]
    predictors = start_of_day_stats.drop(*_TEAM_DAY_KEYS).columns
    return team_games.join(start_of_day_stats, _TEAM_DAY_KEYS).select(
        *base_columns, *predictors
    )
