"""Tests for features and models: reference comparisons, holdout performance and data leakage."""

import random
from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.defaults import FORECAST_DAY, HOLDOUT_START, SCORED_WEEK
from tallyline.functions.calendar import time_literal
from tallyline.models import box_scores, churn, form, likes, queries, ratings, wins
from tallyline.models.logistic import LogisticModel
from tallyline.models.results import filter_decided_games
from tallyline.models.selection import Evidence
from tallyline.schemas import BOX_SCORE_ARCHIVE_SCHEMA
from tallyline.sources.inputs import load
from tests import brute_force
from tests.building import make_game, make_date, view
from tests.comparing import assert_rows_equal

RATING_COLUMNS = ["game_id", "league", "home_rating", "away_rating", "home_expected"]


def compute_roc_auc(predictions):
    """Compute ROC AUC from a DataFrame whose last two columns are the label and probability."""
    return brute_force.area_under_curve(row[-2:] for row in predictions.collect())


def test_elo_ratings_match_reference_implementation(spark, data_dir):
    expected = brute_force.elo(load(spark, data_dir, "game_results").collect())
    assert_rows_equal(queries.team_ratings(spark, data_dir), expected)


@pytest.mark.parametrize("games_per_task", [30, 120, 10**6])
def test_chunking_large_leagues_preserves_ratings(spark, awkward_dir, games_per_task):
    games = load(spark, awkward_dir, "game_results")
    ratings_df = ratings.compute_elo_ratings(
        filter_decided_games(games), games_per_task=games_per_task
    )
    assert_rows_equal(
        ratings_df.select(*RATING_COLUMNS), brute_force.elo(games.collect())
    )


def test_large_chunks_of_one_league_converge_in_few_iterations(build, monkeypatch):
    rng = random.Random(3)
    matchups = [
        (rng.sample(range(4), 2), rng.sample(range(9), 2)) for _ in range(20_000)
    ]
    games = build.games(
        *(make_game(game_id, "11-01", *row) for game_id, row in enumerate(matchups))
    )
    follow_spy = Mock(wraps=ratings._follow)
    monkeypatch.setattr(ratings, "_follow", follow_spy)
    ratings_df = ratings.compute_elo_ratings(
        filter_decided_games(games), games_per_task=2000
    )
    assert_rows_equal(
        ratings_df.select(*RATING_COLUMNS), brute_force.elo(games.collect())
    )
    assert follow_spy.call_count <= 4
    assert ratings_df.exceptAll(
        ratings.compute_elo_ratings(filter_decided_games(games))
    ).isEmpty()


def test_features_exclude_same_day_games(build):
    games = build.games(
        make_game(9, "11-01", (1, 2), (10, 0)),
        make_game(3, "11-02", (3, 1), (30, 20)),
        make_game(4, "11-02", (1, 2), (40, 0)),
        make_game(5, "11-02", (1, 2), (5, 5)),
        make_game(1, "11-03", (1, 2), (1, 0)),
        make_game(2, "11-04", (1, 2), (1, 0), season=2025),
    )
    predictors = form.compute_rolling_predictors(
        filter_decided_games(games), history=2
    ).filter("team_id = 1")
    expected = [
        (9, 0, None, None),
        (3, 1, 1.0, 10.0),
        (4, 1, 1.0, 10.0),
        (1, 2, 0.5, 30.0),
        (2, 0, None, None),
    ]
    assert_rows_equal(
        predictors.select("game_id", "prior_games", "win_share", "avg_pts"), expected
    )
    second_day_ratings = ratings.get_start_of_day_ratings(
        filter_decided_games(games)
    ).filter("team_id = 1 AND game_date = '2023-11-02'")
    assert_rows_equal(second_day_ratings.select("rating"), [(1510.0,)])


def test_forward_selection_finds_informative_features_and_reports_holdout_error(spark):
    rng = np.random.default_rng(0)
    noise, weak, strong = rng.normal(size=(3, 3000))
    label = 2 * strong + weak + rng.normal(size=3000) > 0
    period = np.arange(3000) % 2
    columns = [column.tolist() for column in (noise, weak, strong, label, period)]
    examples = spark.createDataFrame(
        zip(*columns), ["noise", "weak", "strong", "label", "period"]
    )
    candidates = ["noise", "flat", "weak", "strong"]
    examples = examples.withColumn("flat", F.lit(3.0))
    stats = Evidence.gather(examples, candidates, "label", "period")

    first, second, *rest = stats.select_forward()
    assert list(stats.best_model().weights) == ["strong", "weak"]
    assert (first.feature, second.feature) == ("strong", "weak")
    assert first.selected and second.selected
    assert all(step.gain < 0.001 for step in rest)
    coefficients = np.polyfit(strong[period == 0], label[period == 0], 1)
    holdout_mse = np.mean(
        (np.polyval(coefficients, strong[period == 1]) - label[period == 1]) ** 2
    )
    assert first.brier_score == pytest.approx(holdout_mse, rel=0.01)


def test_model_from_cross_product_sums_recovers_true_coefficients(spark):
    rng = np.random.default_rng(1)
    label = rng.random(20_000) < 0.7
    rows = zip((rng.normal(size=20_000) + label).tolist(), label.tolist(), [0] * 20_000)
    examples = spark.createDataFrame(rows, ["x", "label", "period"])
    model = Evidence.gather(examples, ["x"], "label", "period").best_model()
    assert model.weights["x"] == pytest.approx(1, abs=0.05)
    assert model.intercept == pytest.approx(np.log(7 / 3) - 0.5, abs=0.05)


def test_team_rating_is_best_win_predictor(spark, data_dir):
    steps = queries.win_feature_selection(spark, data_dir).orderBy("step").collect()
    assert sorted(step.feature for step in steps) == sorted(wins.CANDIDATE_FEATURES)
    assert steps[0].feature == "rating" and steps[0].selected and steps[0].gain > 0.01


def test_win_model_beats_home_team_baseline_without_leakage(spark, data_dir, target):
    games = load(spark, data_dir, "game_results")
    output = wins.backtest(games, target)
    predictions = output.read("predictions")
    assert compute_roc_auc(predictions) > 0.63
    season_metrics = output.read("quality").orderBy("season").collect()
    assert [row.season for row in season_metrics] == [2022, 2023]
    assert all(row.accuracy > row.home_pick_accuracy for row in season_metrics)

    saved_models = {2023: LogisticModel.load(spark, f"{target}/models/2023")}
    steps = (
        wins.select_predictors(games.filter("season < 2023"))
        .filter("selected")
        .orderBy("step")
    )
    assert list(saved_models[2023].weights) == [
        step.feature for step in steps.collect()
    ]
    assert_rows_equal(
        wins.predict(
            wins.build_matchup_features(filter_decided_games(games)), saved_models
        ),
        predictions.filter("season = 2023"),
    )

    cutoff_date = date(2022, 1, 15)
    is_on_or_after_cutoff = F.col("game_date") >= cutoff_date
    swapped_columns = {
        a: F.when(is_on_or_after_cutoff, F.col(b)).otherwise(F.col(a))
        for a, b in (("home", "away"), ("away", "home"))
    }
    perturbed_predictions = wins.backtest(
        games.withColumns(swapped_columns), f"{target}-other"
    ).read("predictions")
    games_through_cutoff = games.filter(F.col("game_date") <= cutoff_date)
    assert_rows_equal(
        *(
            df.join(games_through_cutoff, "game_id", "left_semi").drop("home_won")
            for df in (predictions, perturbed_predictions)
        )
    )


def test_forecast_covers_all_scheduled_games_without_leakage(spark, data_dir):
    games = load(spark, data_dir, "game_results")
    is_past = F.col("game_date") < FORECAST_DAY
    forecast = queries.win_forecast(spark, data_dir)
    assert_rows_equal(
        forecast.select("game_id", "game_date"),
        games.filter(~is_past).select("game_id", "game_date"),
    )
    outcomes = forecast.join(filter_decided_games(games), "game_id")
    assert compute_roc_auc(outcomes.select("home_won", "home_win_probability")) > 0.6
    masked_games = games.withColumns(
        {side: F.when(is_past, F.col(side)) for side in ("home", "away")}
    )
    assert_rows_equal(wins.forecast(masked_games, FORECAST_DAY), forecast)


def test_every_upcoming_game_has_plausible_win_probability(spark, data_dir):
    forecast = queries.upcoming_forecast(spark, data_dir)
    in_range_df = forecast.filter("home_win_probability BETWEEN 0.02 AND 0.98")
    assert_rows_equal(
        in_range_df.select("game_id"),
        load(spark, data_dir, "upcoming_games").select("game_id"),
    )


def test_archive_backtest_writes_games_models_and_quarantine(spark, build, target):
    def make_page(day, points, team="A &amp; B", end="</html>"):
        tables = [
            f'<table class="box full" data-side={side} data-team="{name}">'
            f"<tr><td data-stat=pts> {team_points} <td data-stat=stl>2<tr><td data-stat=stl>1</table>"
            for side, name, team_points in zip(("home", "away"), (team, "C"), points)
        ]
        return f"<time datetime={day}>{''.join(tables)}{end}"

    # The pages are synthetic, and the last four are deliberately malformed.
    bodies = [
        make_page("2000-01-01", (1, 2)),
        make_page("2001-06-30", (2, 1)),
        make_page("2001-07-01", (1, 2)),
    ]
    bodies += [
        make_page("2001-07-01", (3, 2), "A &#38; B"),
        make_page("2001-07-02", (2, 1)),
    ]
    bodies += [make_page("2001-07-02", (2, 2)), make_page("2001-07-03", (2, "-"))]
    bodies += [make_page("2001-02-30", (1, 2)), make_page("2001-08-01", (1, 2), "")]
    bodies += [make_page("x", (1, 2), end="")]
    rows = [(n, "20000101AB0.html", body) for n, body in enumerate(bodies)] + [
        (99, "x", bodies[0])
    ]
    output = box_scores.parse_and_backtest(
        build.table(BOX_SCORE_ARCHIVE_SCHEMA, rows), target
    )
    predictions = output.read("predictions").drop("home_win_probability")
    assert_rows_equal(predictions, [("AB", date(2001, 7, 1), "A & B", "C", 2002, True)])
    assert_rows_equal(
        output.read("games").select("page_id", "home.stl"),
        [(n, 3) for n in (0, 1, 3, 5, 6)],
    )
    reasons = {7: "no_date", 8: "no_team", 9: "cut_off", 99: "no_league"}
    assert_rows_equal(output.read("quarantine").drop("page_key"), reasons.items())
    accuracy_columns = ["accuracy", "accuracy_without_rolling", "home_pick_accuracy"]
    assert output.read("quality").select(*accuracy_columns).dropna().count() == 1
    assert LogisticModel.load(spark, f"{target}/models/2002").weights


def test_churn_model_meets_auc_threshold_without_leakage(spark, data_dir, target):
    feed = load(spark, data_dir, "feed_actions")
    output = churn.train_and_evaluate(feed, target, SCORED_WEEK)
    predictions = output.read("predictions")
    assert compute_roc_auc(predictions) > 0.65
    assert output.read("quality").first().auc == pytest.approx(
        compute_roc_auc(predictions), abs=0.001
    )

    truncated_feed = feed.filter(
        F.col("time") < time_literal(SCORED_WEEK + timedelta(weeks=1))
    )
    leak_free_predictions = churn.train_and_evaluate(
        truncated_feed, f"{target}-blind", SCORED_WEEK
    ).read("predictions")
    assert_rows_equal(leak_free_predictions.drop("gone"), predictions.drop("gone"))
    examples = churn.build_user_week_examples(feed, SCORED_WEEK)
    assert_rows_equal(
        churn.predict(examples, LogisticModel.load(spark, target), SCORED_WEEK),
        predictions,
    )


def test_like_model_meets_auc_threshold_without_label_leakage(spark, data_dir, target):
    feed = load(spark, data_dir, "feed_actions")
    predictions = likes.train_and_test(feed, target, HOLDOUT_START).read("predictions")
    assert compute_roc_auc(predictions) > 0.6

    without_holdout_likes = feed.filter(
        (F.col("action") == "view") | (F.col("time") < time_literal(HOLDOUT_START))
    )
    leak_free_predictions = likes.train_and_test(
        without_holdout_likes, f"{target}-blind", HOLDOUT_START
    ).read("predictions")
    assert_rows_equal(leak_free_predictions.drop("liked"), predictions.drop("liked"))
    holdout_pairs = likes.aggregate_user_post_views(feed).join(
        predictions, ["user_id", "post_id"], "left_semi"
    )
    assert_rows_equal(
        likes.LikeModel.load(spark, target).predict(holdout_pairs), predictions
    )


def test_like_model_fits_without_recent_activity(spark, data_dir):
    pairs = likes.aggregate_user_post_views(load(spark, data_dir, "feed_actions"))
    older_pairs = pairs.filter(
        F.col("viewed_at") < time_literal(HOLDOUT_START - timedelta(days=20))
    )
    weights = likes.LikeModel.fit(
        older_pairs, HOLDOUT_START, training_days=7
    ).weights.weights
    assert len(weights) == 2 and min(weights.values()) > 0


def test_single_class_model_falls_back_to_base_rate(build):
    examples = build.table("x double, y boolean", [(1.0, True), (None, True)])
    model = LogisticModel.fit(examples, ["x"], "y")
    assert_rows_equal(examples.select(model.probability()), [(0.75,), (0.75,)])
