"""Churn prediction: which of a week's active users will be inactive the following week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.analytics.flow import WEEK
from tallyline.functions import measures
from tallyline.functions.calendar import (
    day_literal,
    get_week_start,
    week_start,
    get_previous_day,
)
from tallyline.models.logistic import LogisticModel, evaluate_predictions
from tallyline.operators.filters import filter_by_date_range, filter_not_null
from tallyline.plans.lineage import checkpoint_dataframe
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication

PREDICTORS = (
    "log_events",
    "active_days",
    "last_weekday",
    "like_share",
    "ads_share",
    "log_weeks_known",
    "active_week_share",
    "log_days_per_week",
    "active_week_before",
)


def build_user_week_examples(feed: DataFrame, last_week: date) -> DataFrame:
    """Build predictors and the churn label ``gone`` per active user-week through ``last_week``.

    Predictors use the current and earlier weeks; only the label uses the following week.
    """
    if last_week != get_week_start(last_week):
        raise ValueError(f"weeks are named by their Monday, which {last_week} is not")
    weekly_activity = (
        filter_not_null(
            filter_by_date_range(feed, None, get_previous_day(last_week + 2 * WEEK)),
            "user_id",
        )
        .groupBy("user_id", week_start("time").alias("week"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.weekday("time")).alias("active_days"),
            F.max(F.weekday("time")).alias("last_weekday"),
            measures.likes(),
            F.count_if(F.col("source") == "ads").alias("from_ads"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    tenure_weeks = F.datediff("week", F.min("week").over(user_window)) / WEEK.days + 1
    days_since_previous = F.datediff("week", F.lag("week").over(user_window))
    days_to_next = F.datediff(F.lead("week").over(user_window), "week")
    return weekly_activity.select(
        "user_id",
        "week",
        (~days_to_next.eqNullSafe(WEEK.days)).alias("gone"),
        F.log("events").alias("log_events"),
        "active_days",
        "last_weekday",
        (F.col("likes") / F.col("events")).alias("like_share"),
        (F.col("from_ads") / F.col("events")).alias("ads_share"),
        F.log(tenure_weeks).alias("log_weeks_known"),
        (F.count("*").over(user_window) / tenure_weeks).alias("active_week_share"),
        F.log(F.sum("active_days").over(user_window) / tenure_weeks).alias(
            "log_days_per_week"
        ),
        days_since_previous.eqNullSafe(WEEK.days).alias("active_week_before"),
    ).filter(F.col("week") <= day_literal(last_week))


def predict(examples: DataFrame, model: LogisticModel, week: date) -> DataFrame:
    """Score one week's users from the output of ``build_user_week_examples``."""
    active_users = examples.filter(F.col("week") == day_literal(week))
    return active_users.select(
        "user_id", "gone", model.probability().alias("gone_probability")
    )


def train_and_evaluate(feed: DataFrame, output_path: str, week: date) -> Publication:
    """Train on the weeks before ``week`` and score that week's users.

    Writes the model, ``predictions`` and ``quality`` metrics to ``output_path``.
    """
    examples = checkpoint_dataframe(
        build_user_week_examples(enforce_input_schema(feed, "feed_actions"), week)
    )
    model = LogisticModel.fit(
        examples.filter(F.col("week") < day_literal(week)), PREDICTORS, "gone"
    )
    model.save(feed.sparkSession, output_path)
    predictions = predict(examples, model, week)
    return Publication(feed.sparkSession, output_path).write(
        {
            "predictions": predictions,
            "quality": evaluate_predictions(predictions, "gone", "gone_probability"),
        }
    )
