"""Basic feed metrics. Actions must match exactly, so ``View`` and ``like `` are not counted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"


def is_view() -> Column:
    """Check whether a feed event is a view."""
    return F.col("action") == VIEW


def is_like() -> Column:
    """Check whether a feed event is a like."""
    return F.col("action") == LIKE


def views() -> Column:
    """Count the views in a group."""
    return F.count_if(is_view()).alias("views")


def likes() -> Column:
    """Count the likes in a group."""
    return F.count_if(is_like()).alias("likes")


def ctr() -> Column:
    """Return the click-through rate, ``likes`` / ``views``, or null if there are no views."""
    return F.try_divide("likes", "views").alias("ctr")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column name."""
    return [total(name).alias(name) for name in names]
