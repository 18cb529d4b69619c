"""Weekly user acquisition, retention and churn. Weeks are identified by their Monday start date.

Events are first deduplicated by user and week, so rows per user are bounded by the number of weeks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.analytics.acquisition import get_active_periods
from tallyline.functions.calendar import day_literal, get_week_start, week_start
from tallyline.operators.filters import filter_not_null
from tallyline.plans.lineage import checkpoint_dataframe

STATUSES = ("gone", "new", "old")
LIFECYCLE_STAGES = ("first_time", "retained", "returned", "gone")
WEEK = timedelta(weeks=1)


def get_user_weeks(feed: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``week``) pairs with feed activity."""
    valid_events = filter_not_null(feed, "user_id", "time")
    return valid_events.select("user_id", week_start("time").alias("week")).distinct()


def _assign_lifecycle_stages(user_weeks: DataFrame) -> DataFrame:
    """Assign a ``stage`` to each active user-week and add a ``gone`` week after each streak."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    prev_active = F.lag("week").over(user_window)
    next_active = F.lead("week").over(user_window)
    next_week = F.date_add("week", WEEK.days)
    labeled_weeks = user_weeks.withColumns(
        {
            "stage": F.when(prev_active.isNull(), "first_time")
            .when(F.datediff("week", prev_active) == WEEK.days, "retained")
            .otherwise("returned"),
            "leaves": ~next_active.eqNullSafe(next_week),
        }
    )
    active_row = F.struct("week", "stage")
    churn_row = F.struct(next_week.alias("week"), F.lit("gone").alias("stage"))
    rows = F.when(F.col("leaves"), F.array(active_row, churn_row)).otherwise(
        F.array(active_row)
    )
    return labeled_weeks.select(*user_weeks.drop("week").columns, F.inline(rows))


def assign_user_statuses(user_weeks: DataFrame, run_date: date) -> DataFrame:
    """Derive each user's ``status`` in ``this_week`` from distinct user-weeks.

    ``old`` users are active in both this week and the previous one, ``new`` users in this week but
    not the previous one (including reactivated users), and ``gone`` users in the previous week but
    not this one. The week after the run date's week has not started, so it has no ``gone`` rows.
    """
    stage = F.col("stage")
    status = (
        F.when(stage == "gone", "gone")
        .when(stage == "retained", "old")
        .otherwise("new")
    )
    is_next_week = F.col("week") == day_literal(get_week_start(run_date) + WEEK)
    valid_weeks = _assign_lifecycle_stages(user_weeks).filter(
        ~(is_next_week & (stage == "gone"))
    )
    return valid_weeks.select(
        "user_id", F.col("week").alias("this_week"), status.alias("status")
    )


def count_statuses(statuses: DataFrame, count_expr: Column) -> DataFrame:
    """Aggregate ``count_expr`` as ``amount`` per week and status, negated for ``gone``."""
    sign = F.when(F.col("status") == "gone", -1).otherwise(1)
    return statuses.groupBy("this_week", "status").agg(
        (sign * count_expr).alias("amount")
    )


def user_flow(feed: DataFrame, run_date: date) -> DataFrame:
    """Compute exact weekly counts of new, old and gone users; see ``assign_user_statuses``."""
    return count_statuses(
        assign_user_statuses(get_user_weeks(feed), run_date), F.count("*")
    )


def pivot_user_flow(user_flow: DataFrame) -> DataFrame:
    """Pivot the user flow to one column per status, null where a week has no such users."""
    return user_flow.groupBy("this_week").pivot("status", list(STATUSES)).sum("amount")


def summarize_active_weeks(feed: DataFrame) -> DataFrame:
    """Return each user's sorted active ``weeks``, week count and longest consecutive streak."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    is_consecutive = F.datediff("week", F.lag("week").over(user_window)).eqNullSafe(
        WEEK.days
    )
    streak_start = F.max(F.when(~F.col("continues"), F.col("week"))).over(user_window)
    return (
        get_user_weeks(feed)
        .withColumn("continues", is_consecutive)
        .withColumn(
            "streak", (F.datediff("week", streak_start) / WEEK.days + 1).cast("int")
        )
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list("week")).alias("weeks"),
            F.count("*").cast("int").alias("week_count"),
            F.max("streak").alias("longest_streak"),
        )
    )


def compute_lifecycle_by_source(feed: DataFrame) -> DataFrame:
    """Count users in each lifecycle stage per week and acquisition source.

    The result ends at the last week with any activity. The following week is excluded because
    every user would appear to have churned.
    """
    counts = checkpoint_dataframe(
        _assign_lifecycle_stages(get_active_periods(feed, week_start("time"), "week"))
        .groupBy("week", "source")
        .agg(
            *(
                F.count_if(F.col("stage") == stage).alias(stage)
                for stage in LIFECYCLE_STAGES
            )
        )
    )
    return counts.filter(F.col("week") < counts.agg(F.max("week")).scalar())
