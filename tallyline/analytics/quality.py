"""Data quality checks for invalid, duplicate and late-arriving rows in the event tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.functions.calendar import interval
from tallyline.operators.filters import filter_not_null
from tallyline.sources.inputs import require_load_time

KNOWN_OPERATING_SYSTEMS = ("Android", "iOS")

# Report and load cutoffs, as offsets from the start of the event date.
REPORT_DELAY = timedelta(days=1, hours=11)
LOAD_DELAY = timedelta(days=1, hours=23)


def _union_events(feed_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    feed_df = feed_df.select(F.lit("feed_actions").alias("table_name"), "*")
    messages_df = messages_df.select(F.lit("message_actions").alias("table_name"), "*")
    return feed_df.unionByName(messages_df)


def _is_null_or_not_in(column: str, allowed_values: tuple[str, ...]) -> Column:
    return F.isnull(column) | ~F.col(column).isin(*allowed_values)


def _audit_table(
    events: DataFrame, target_col: str, is_invalid_action: Column
) -> DataFrame:
    checks = {
        "null_user": F.isnull("user_id"),
        "null_time": F.isnull("time"),
        "null_target": F.isnull(target_col),
        "odd_action": is_invalid_action,
        "odd_os": _is_null_or_not_in("os", KNOWN_OPERATING_SYSTEMS),
        "future_time": F.col("time") > F.col("loaded_at"),
    }
    load_date = F.to_date("loaded_at")
    daily_counts = events.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    deduped_counts = (
        events.groupBy(*events.drop("loaded_at").columns)
        .agg(F.min(load_date).alias("load_date"))
        .groupBy("load_date")
        .count()
    )
    duplicate_count = F.col("row_count") - F.coalesce("count", F.lit(0))
    return (
        daily_counts.join(deduped_counts, "load_date", "left")
        .withColumn("repeated", duplicate_count)
        .drop("count")
    )


def audit_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count rows failing each check per table and load date. A row can fail multiple checks.

    ``repeated`` counts duplicates after an event's first delivery, comparing all columns except
    ``loaded_at``.
    """
    require_load_time(feed, messages)
    is_invalid_action = _is_null_or_not_in("action", (measures.VIEW, measures.LIKE))
    return _union_events(
        _audit_table(feed, "post_id", is_invalid_action),
        _audit_table(messages, "receiver_id", F.lit(False)),
    )


def count_late_rows(
    feed: DataFrame,
    messages: DataFrame,
    report_delay: timedelta = REPORT_DELAY,
    load_delay: timedelta = LOAD_DELAY,
) -> DataFrame:
    """Count rows that arrived after the report and load cutoffs, per table and event date.

    ``users_missed`` counts users whose rows for that date all arrived after the load cutoff.
    """
    require_load_time(feed, messages)
    event_date = F.to_date("time")

    def count_after_cutoff(delay: timedelta) -> Column:
        return F.count_if(
            F.col("loaded_at") > event_date.cast("timestamp_ntz") + interval(delay)
        )

    def summarize_late_arrivals(events: DataFrame) -> DataFrame:
        is_missed_user = F.isnotnull("user_id") & (F.col("late") == F.col("rows"))
        return (
            filter_not_null(events, "time")
            .groupBy(event_date.alias("event_date"), "user_id")
            .agg(
                F.count("*").alias("rows"),
                count_after_cutoff(report_delay).alias("unreported"),
                count_after_cutoff(load_delay).alias("late"),
            )
            .groupBy("event_date")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("unreported").alias("after_report"),
                F.sum("late").alias("after_load"),
                F.count_if(is_missed_user).alias("users_missed"),
            )
        )

    return _union_events(
        summarize_late_arrivals(feed), summarize_late_arrivals(messages)
    )
