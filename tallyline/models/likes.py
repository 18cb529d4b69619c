"""Predict the probability that a user likes a viewed post (an expected click-through rate)."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.analytics.posts import filter_valid_reactions
from tallyline.functions import measures
from tallyline.functions.calendar import time_literal
from tallyline.models.logistic import LogisticModel, evaluate_predictions
from tallyline.operators.filters import filter_not_null
from tallyline.operators.joins import HotKeys
from tallyline.plans.lineage import checkpoint_dataframe, staged
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication

# Maps each predictor to the join key of its lookup table of historical like rates.
PREDICTORS = {"user_log_odds": "user_id", "post_log_odds": "post_id"}
TRAINING_DAYS = 14

# A prior of two likes in ten views smooths the rates of users and posts with little history.
_PRIOR_LIKED, _PRIOR_PASSED = 2, 8


def aggregate_user_post_views(feed: DataFrame) -> DataFrame:
    """Return the first view time and first like time, if any, per user and viewed post."""
    first_view = F.min(F.when(measures.is_view(), F.col("time"))).alias("viewed_at")
    first_like = F.min(F.when(measures.is_like(), F.col("time"))).alias("liked_at")
    views = (
        filter_valid_reactions(feed)
        .groupBy("user_id", "post_id")
        .agg(first_view, first_like)
    )
    return filter_not_null(views, "viewed_at")


def _is_before(column: str, cutoff: date) -> Column:
    return F.isnotnull(column) & (F.col(column) < time_literal(cutoff))


def _compute_historical_log_odds(
    views: DataFrame, cutoff: date
) -> dict[str, DataFrame]:
    """Compute per-user and per-post like log-odds before ``cutoff``, relative to the prior."""
    is_liked = _is_before("liked_at", cutoff)
    odds_ratio = (F.count_if(is_liked) / _PRIOR_LIKED + 1) / (
        F.count_if(~is_liked) / _PRIOR_PASSED + 1
    )
    past_views = views.filter(_is_before("viewed_at", cutoff))
    return {
        name: past_views.groupBy(key).agg(F.log(odds_ratio).alias(name))
        for name, key in PREDICTORS.items()
    }


def _with_predictors(
    views: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> DataFrame:
    enriched_views = views
    for name, join_key in PREDICTORS.items():
        enriched_views = HotKeys.measure(views, join_key).join(
            enriched_views, lookup_tables[name], "left"
        )
    return enriched_views


@dataclass(frozen=True)
class LikeModel:
    """Historical like rates of users and posts, and the logistic model that combines them."""

    weights: LogisticModel
    records: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, views: DataFrame, cutoff: date, training_days: int = TRAINING_DAYS
    ) -> "LikeModel":
        """Train on ``aggregate_user_post_views`` output, using only events before ``cutoff``.

        The lookup tables in ``records`` cover the full history. The weights are fitted on views
        from the last ``training_days``, with like rates computed before that window. The window
        ends on the last day with views and spans at most half of the history.
        """
        if training_days < 1:
            raise ValueError("training needs at least one day")
        view_date = F.to_date("viewed_at")
        min_date, max_date = (
            views.filter(_is_before("viewed_at", cutoff))
            .agg(F.min(view_date), F.max(view_date))
            .first()
        )
        train_start = (
            max_date - min(timedelta(training_days - 1), (max_date - min_date) // 2)
            if max_date
            else cutoff
        )
        train_views = views.filter(
            _is_before("viewed_at", cutoff) & ~_is_before("viewed_at", train_start)
        )
        examples = _with_predictors(
            train_views, _compute_historical_log_odds(views, train_start)
        )
        examples = examples.select(
            *PREDICTORS, _is_before("liked_at", cutoff).alias("liked")
        )
        weights = LogisticModel.fit(
            checkpoint_dataframe(examples), list(PREDICTORS), "liked"
        )
        return cls(weights, _compute_historical_log_odds(views, cutoff))

    def predict(self, views: DataFrame) -> DataFrame:
        """Score ``aggregate_user_post_views`` output; unseen users and posts get the prior rate."""
        return _with_predictors(views, self.records).select(
            "user_id",
            "post_id",
            F.isnotnull("liked_at").alias("liked"),
            self.weights.probability().alias("like_probability"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        self.weights.save(spark, path)
        Publication(spark, f"{path}/records").write(self.records)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LikeModel":
        """Load a saved model; scoring with it requires no historical events."""
        publication = Publication(spark, f"{path}/records")
        return cls(
            LogisticModel.load(spark, path),
            {name: publication.read(name) for name in PREDICTORS},
        )


def train_and_test(
    feed: DataFrame, output_path: str, cutoff: date, training_days: int = TRAINING_DAYS
) -> Publication:
    """Train on events before ``cutoff`` and score user-post pairs first viewed on or after it.

    Writes the model, ``predictions`` and ``quality`` metrics to ``output_path``.
    """
    spark = feed.sparkSession
    with staged(
        aggregate_user_post_views(enforce_input_schema(feed, "feed_actions"))
    ) as views:
        LikeModel.fit(views, cutoff, training_days).save(spark, output_path)
        test_views = views.filter(~_is_before("viewed_at", cutoff))
        predictions = checkpoint_dataframe(
            LikeModel.load(spark, output_path).predict(test_views)
        )
    return Publication(spark, output_path).write(
        {
            "predictions": predictions,
            "quality": evaluate_predictions(predictions, "liked", "like_probability"),
        }
    )
