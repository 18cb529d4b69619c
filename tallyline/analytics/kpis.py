"""Core KPIs (DAU, likes, views, click-through rate), summary text and anomaly alerts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.calendar import (
    interval,
    seconds_between,
    slot_start,
    get_previous_day,
)
from tallyline.functions.text import format_percent, render_template
from tallyline.operators.filters import filter_by_date_range, filter_not_null

METRICS = ("dau", "likes", "views", "ctr")
REPORT_DAYS = 7

# Established morning summary format (in Russian): key metrics for the date, DAU, views, likes, CTR.
SUMMARY_TEMPLATE = "Ключевые метрики за {date}:\nDAU: {dau}\nПросмотры: {views}\nЛайки: {likes}\nCTR: {ctr}"

_HOUR = timedelta(hours=1)
_BASELINE_DAYS = 7
_GAP_FILL_CHUNK_HOURS = 24 * 7


def _date() -> Column:
    return F.to_date("time").alias("date")


def compute_daily_activity(feed: DataFrame) -> DataFrame:
    """Count likes and views for each date in the feed."""
    return (
        filter_not_null(feed, "time")
        .groupBy(_date())
        .agg(measures.likes(), measures.views())
    )


def compute_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute DAU, likes, views and CTR for each date in the feed."""
    dau = F.count_distinct("user_id").alias("dau")
    daily_counts = (
        filter_not_null(feed, "time")
        .groupBy(_date())
        .agg(dau, measures.likes(), measures.views())
    )
    return daily_counts.select("*", measures.ctr())


def trailing_kpis(
    feed: DataFrame, run_date: date, days: int = REPORT_DAYS
) -> DataFrame:
    """Compute daily KPIs for the ``days`` full days before the run date, reading only those."""
    return compute_daily_kpis(
        filter_by_date_range(
            feed, run_date - timedelta(days=days), get_previous_day(run_date)
        )
    )


def unpivot_kpis(kpis: DataFrame) -> DataFrame:
    """Unpivot KPIs to long format for charting: one ``value`` per ``date`` and ``metric``."""
    values = [F.col(name).cast("double").alias(name) for name in METRICS]
    return kpis.unpivot("date", values, "metric", "value")


def render_summary(kpis: DataFrame, template: str = SUMMARY_TEMPLATE) -> DataFrame:
    """Render the summary ``text`` for the latest ``date``. Empty input produces no rows.

    The template may use ``{date}``, ``{dau}``, ``{views}``, ``{likes}`` and ``{ctr}``.
    """
    values = {name: F.col(name) for name in ("date", "dau", "views", "likes")}
    text = render_template(
        template, {**values, "ctr": format_percent(F.col("likes"), F.col("views"))}
    )
    return kpis.orderBy(F.desc("date")).limit(1).select("date", text.alias("text"))


def compute_period_change(kpis: DataFrame) -> DataFrame:
    """Compute day-over-day and week-over-week ratios, null if the comparison date is missing."""
    metric_window = Window.partitionBy("metric").orderBy(F.unix_date("date"))

    def lag_ratio(days: int) -> Column:
        return F.try_divide(
            "value", F.max("value").over(metric_window.rangeBetween(-days, -days))
        )

    return unpivot_kpis(kpis).withColumns(
        {"day_ratio": lag_ratio(1), "week_ratio": lag_ratio(7)}
    )


def count_hourly_events(feed: DataFrame) -> DataFrame:
    """Count views and likes per hour over the feed's time range, zero-filling missing hours.

    Gaps are split into chunks and repartitioned so they are exploded into hours in parallel.
    """
    hourly = feed.select(slot_start("time", _HOUR).alias("hour"), "action").groupBy(
        "hour"
    )
    hourly = hourly.agg(
        measures.views().alias(measures.VIEW), measures.likes().alias(measures.LIKE)
    )
    hours_to_next = (
        seconds_between("hour", F.lead("hour").over(Window.orderBy("hour")))
        / _HOUR.seconds
    )
    with_gaps = hourly.withColumn(
        "silent", F.coalesce(hours_to_next.cast("int") - 1, F.lit(0))
    )
    chunk_start = F.explode(
        F.sequence(F.lit(0), "silent", F.lit(_GAP_FILL_CHUNK_HOURS))
    )
    num_partitions = feed.sparkSession.sparkContext.defaultParallelism
    chunks = with_gaps.withColumn("first", chunk_start).repartition(
        num_partitions, "hour", "first"
    )
    chunk_end = F.least("silent", F.col("first") + _GAP_FILL_CHUNK_HOURS - 1)
    all_hours = chunks.withColumn("step", F.explode(F.sequence("first", chunk_end)))
    actions = (measures.VIEW, measures.LIKE)
    return all_hours.select(
        (F.col("hour") + F.col("step") * interval(_HOUR)).alias("hour_start"),
        *(
            F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in actions
        ),
    ).unpivot("hour_start", list(actions), "action", "events")


def detect_hourly_anomalies(feed: DataFrame, factor: float = 2) -> DataFrame:
    """Classify each hour's view and like counts as ``high``, ``low`` or ``normal``.

    The ``baseline`` is the median for the same hour over the previous seven days. A count is
    anomalous if it is above ``baseline * factor`` or below ``baseline / factor``. Both ``baseline``
    and ``alert`` are null for the first week.
    """
    hour_window = Window.partitionBy("action", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    history = F.sort_array(
        F.collect_list("events").over(hour_window.rowsBetween(-_BASELINE_DAYS, -1))
    )
    events = F.col("events")
    baseline = F.col("baseline")
    return (
        count_hourly_events(feed)
        .withColumn(
            "baseline",
            F.when(F.size(history) == _BASELINE_DAYS, history[_BASELINE_DAYS // 2]),
        )
        .withColumn(
            "alert",
            F.when(events > baseline * factor, "high")
            .when(events * factor < baseline, "low")
            .when(baseline.isNotNull(), "normal"),
        )
    )
