"""Game outcome prediction: feature engineering, feature selection, backtesting and forecasting."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import day_literal
from tallyline.models import form, ratings
from tallyline.models.logistic import LogisticModel, evaluate_predictions
from tallyline.models.results import filter_decided_games, get_games_as_of
from tallyline.models.selection import SELECTION_SCHEMA, Evidence
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.schemas import TEAM_STATISTICS
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication

_GAME_METRICS = ("margin", *TEAM_STATISTICS)

LAST_GAME_FEATURES = tuple(f"last_{name}" for name in _GAME_METRICS)
CANDIDATE_FEATURES = (
    "rating",
    "win_share",
    *(f"avg_{name}" for name in _GAME_METRICS),
    *LAST_GAME_FEATURES,
)
TRAINING_SEASONS = 2


def build_matchup_features(results: DataFrame) -> DataFrame:
    """Return one row per game with the home-minus-away differences in ``CANDIDATE_FEATURES``.

    Features use only earlier dates. Differences in rolling features are weighted by the length of
    the shorter team history to discount small samples. Null differences default to 0.
    """
    team_features = form.compute_rolling_predictors(
        results, statistics=_GAME_METRICS, of_last_game=_GAME_METRICS
    )
    team_features = team_features.join(
        ratings.get_start_of_day_ratings(results),
        ["league", "team_id", "game_date"],
        "left",
    )
    history_weight = F.min("prior_games") / form.ROLLING_WINDOW_GAMES
    feature_diffs = []
    for feature in CANDIDATE_FEATURES:
        home, away = (
            F.max(F.when(F.col("side") == side, F.col(feature)))
            for side in ("home", "away")
        )
        diff = home - away if feature == "rating" else (home - away) * history_weight
        feature_diffs.append(F.coalesce(diff, F.lit(0.0)).alias(feature))
    home_won = (F.col("won") == (F.col("side") == "home")).alias("home_won")
    return team_features.groupBy("game_id", "season", home_won).agg(*feature_diffs)


def select_predictors(games: DataFrame) -> DataFrame:
    """Rank ``CANDIDATE_FEATURES`` by forward selection, validating on later seasons."""
    steps = _gather_selection_stats(
        build_matchup_features(filter_decided_games(games))
    ).select_forward()
    return games.sparkSession.createDataFrame(steps, SELECTION_SCHEMA)


def predict(features_df: DataFrame, models: Mapping[int, LogisticModel]) -> DataFrame:
    """Score the output of ``build_matchup_features`` for each season that has a model."""
    return features_df.filter(F.col("season").isin(*models)).select(
        "game_id",
        "season",
        "home_won",
        _predict_win_probability(models).alias("home_win_probability"),
    )


def backtest_seasons(results: DataFrame, model_dir: str) -> dict[str, DataFrame]:
    """Run a walk-forward backtest on every season after the first two.

    Feature selection and training use only earlier seasons, and each season's model is saved with
    its selected features. Returns ``predictions`` and per-season ``quality`` metrics, including
    the accuracy of two baselines: using only last-game features, and always picking the home team.
    """
    features_df = checkpoint_dataframe(build_matchup_features(results))
    selection_stats = _gather_selection_stats(features_df)
    test_seasons = list(selection_stats.sums)[TRAINING_SEASONS:]
    models, baseline_models = (
        {
            season: selection_stats.before(season).best_model(candidates)
            for season in test_seasons
        }
        for candidates in (CANDIDATE_FEATURES, LAST_GAME_FEATURES)
    )
    for season, model in models.items():
        model.save(results.sparkSession, f"{model_dir}/{season}")

    predictions = predict(features_df, models)
    metrics = evaluate_predictions(
        predictions, "home_won", "home_win_probability", by=["season"]
    )
    metrics = metrics.withColumnRenamed("positive_share", "home_pick_accuracy")
    is_correct = (F.col("home_win_probability") >= 0.5) == F.col("home_won")
    baseline = predict(features_df, baseline_models).groupBy("season")
    baseline = baseline.agg(
        F.avg(is_correct.cast("int")).alias("accuracy_without_rolling")
    )
    return {"predictions": predictions, "quality": metrics.join(baseline, "season")}


def backtest(games: DataFrame, output_dir: str) -> Publication:
    """Run ``backtest_seasons`` and publish the results, saving the models under ``models``."""
    outputs = backtest_seasons(
        filter_decided_games(enforce_input_schema(games, "game_results")),
        f"{output_dir}/models",
    )
    return Publication(games.sparkSession, output_dir).write(outputs)


def forecast(games: DataFrame, as_of_date: date) -> DataFrame:
    """Predict home win probabilities for games on or after ``as_of_date`` from earlier results."""
    games = enforce_input_schema(games, "game_results")
    features_df = checkpoint_dataframe(
        build_matchup_features(get_games_as_of(games, as_of_date))
    )
    is_upcoming = F.isnull("home_won")
    model = _gather_selection_stats(features_df.filter(~is_upcoming)).best_model()
    predictions = features_df.filter(is_upcoming).select(
        "game_id", model.probability().alias("home_win_probability")
    )
    schedule = games.select(
        "game_id", "league", "game_date", "home_team_id", "away_team_id"
    )
    return schedule.join(predictions, "game_id")


def forecast_upcoming(games: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Forecast scheduled games using all results before the earliest scheduled date."""
    games = enforce_input_schema(games, "game_results")
    upcoming = enforce_input_schema(upcoming, "upcoming_games")
    as_of_date = upcoming.agg(F.min("game_date")).first()[0] or date.max
    past_games = games.filter(F.col("game_date") < day_literal(as_of_date))
    return forecast(
        past_games.unionByName(upcoming, allowMissingColumns=True), as_of_date
    )


def _gather_selection_stats(features_df: DataFrame) -> Evidence:
    return Evidence.gather(features_df, CANDIDATE_FEATURES, "home_won", "season")


def _predict_win_probability(models: Mapping[int, LogisticModel]) -> Column:
    probability = F.when(F.lit(False), 0.5)
    for season, model in models.items():
        probability = probability.when(F.col("season") == season, model.probability())
    return probability
