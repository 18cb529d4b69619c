"""Enrich feed events with human-readable labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import month_name
from tallyline.functions.profiles import AgeGroups

PREVIEW_ROWS = 270_000


def enrich_events(feed: DataFrame, age_groups: AgeGroups = AgeGroups()) -> DataFrame:
    """Append ``month_name`` and the user's ``age_group`` to each feed row."""
    return feed.withColumns(
        {"month_name": month_name("time"), "age_group": age_groups.label(F.col("age"))}
    )


def preview_events(feed: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary enriched feed rows.

    Coalescing to one partition lets a single task read files sequentially and stop at the limit.
    Writing the result of a plain limit would first read that many rows from every input split.
    """
    return enrich_events(feed.coalesce(1).limit(num_rows))
