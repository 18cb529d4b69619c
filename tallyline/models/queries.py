"""Features and models exposed as named queries over a directory of input tables.

Models and their evaluation metrics are saved to a new path in the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.defaults import FORECAST_DAY, HOLDOUT_START, SCORED_WEEK
from tallyline.models import box_scores, churn, form, likes, ratings, wins
from tallyline.models.results import filter_decided_games
from tallyline.plans.lineage import new_scratch_path
from tallyline.sources.inputs import load, load_events


def team_rolling_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling averages over the ten games preceding each game."""
    predictors = form.compute_rolling_predictors(
        filter_decided_games(load(spark, data_dir, "game_results"))
    )
    return predictors.drop("league", "season", "game_date")


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' pre-game Elo ratings and the home team's expected result."""
    rated_games = ratings.compute_elo_ratings(
        filter_decided_games(load(spark, data_dir, "game_results"))
    )
    return rated_games.select(
        "game_id", "league", "home_rating", "away_rating", "home_expected"
    )


def win_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature selection over ratings, rolling averages and last-game statistics."""
    return wins.select_predictors(load(spark, data_dir, "game_results"))


def win_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's home win probability with a model trained on earlier seasons."""
    games = load(spark, data_dir, "game_results")
    return wins.backtest(games, new_scratch_path(spark, "win-model")).read(
        "predictions"
    )


def win_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Predict the home win probability of every game not yet played as of ``day``."""
    return wins.forecast(load(spark, data_dir, "game_results"), day)


def upcoming_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability of every scheduled game from all results to date."""
    tables = (
        load(spark, data_dir, name) for name in ("game_results", "upcoming_games")
    )
    return wins.forecast_upcoming(*tables)


def box_score_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived game's home win probability from earlier seasons' box-score pages."""
    pages = load(spark, data_dir, "box_score_archive")
    output_path = new_scratch_path(spark, "page-model")
    return box_scores.parse_and_backtest(pages, output_path).read("predictions")


def gone_user_model(
    spark: SparkSession, data_dir: str, week: date = SCORED_WEEK
) -> DataFrame:
    """Predict the next-week churn probability of each user active in ``week``."""
    feed = load(spark, data_dir, "feed_actions")
    output_path = new_scratch_path(spark, "churn-model")
    return churn.train_and_evaluate(feed, output_path, week).read("predictions")


def like_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    training_days: int = likes.TRAINING_DAYS,
) -> DataFrame:
    """Predict the like probability of each user-post pair first viewed on or after ``cutoff``."""
    feed = load(spark, data_dir, "feed_actions")
    output_path = new_scratch_path(spark, "like-model")
    return likes.train_and_test(feed, output_path, cutoff, training_days).read(
        "predictions"
    )
