"""Dashboard datasets: six panels, post statistics and a feed preview."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.analytics import acquisition, audience, events, flow, posts
from tallyline.functions import measures
from tallyline.operators.filters import filter_not_null
from tallyline.plans.lineage import staged
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication


def refresh(
    feed: DataFrame, target: str, run_date: date, cohort_date: date
) -> Publication:
    """Overwrite all eight datasets under ``target``.

    No panel needs a finer grain than user, source and day, so the feed is pre-aggregated to that
    grain once and reused for all six panels.
    """
    feed = enforce_input_schema(feed, "feed_actions")
    by_user_day = filter_not_null(feed, "time").groupBy(
        "user_id", "source", F.to_date("time").alias("time")
    )
    with staged(by_user_day.agg(measures.likes(), measures.views())) as visits:
        by_date = visits.groupBy(F.col("time").alias("date"))
        return Publication(feed.sparkSession, target).write(
            {
                "dau": audience.count_daily_active_users(visits),
                "wau": audience.count_weekly_active_users(visits),
                "mau": audience.count_monthly_active_users(visits),
                "activity": by_date.agg(*measures.sum_columns("likes", "views")),
                "flow": flow.pivot_user_flow(flow.user_flow(visits, run_date)),
                "retention": acquisition.cohort_retention(visits, cohort_date),
                "posts": posts.compute_post_totals(feed),
                "preview": events.preview_events(feed),
            }
        )


def combine_panel_points(dashboard: Publication) -> DataFrame:
    """Union the six panels in long format, with a ``value`` per ``panel``, ``series`` and ``x``."""

    def unpivot_panel(panel: str, x_col: str, series_cols: dict[str, str]) -> DataFrame:
        values = [F.col(column).alias(name) for name, column in series_cols.items()]
        return dashboard.read(panel).unpivot(
            F.col(x_col).alias("x"), values, "series", "value"
        )

    panels = {
        "dau": unpivot_panel("dau", "date", {"users": "users"}),
        "wau": unpivot_panel("wau", "week", {"users": "users"}),
        "mau": unpivot_panel("mau", "month", {"users": "users"}),
        "activity": unpivot_panel(
            "activity", "date", {measures.LIKE: "likes", measures.VIEW: "views"}
        ),
        "flow": unpivot_panel(
            "flow", "this_week", {status: status for status in flow.STATUSES}
        ),
        "retention": dashboard.read("retention").toDF("series", "x", "value"),
    }
    columns = ["series", F.col("x").cast("string"), F.col("value").cast("double")]
    panel_dfs = (
        df.select(F.lit(panel).alias("panel"), *columns) for panel, df in panels.items()
    )
    return filter_not_null(reduce(DataFrame.union, panel_dfs), "value")
