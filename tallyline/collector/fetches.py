"""Fetch log processing: usable responses, the retry queue and storage key collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.urls import page_key

FIRST_ERROR_STATUS = 400


def is_usable() -> Column:
    """Return a predicate for successful fetches with a non-empty body.

    Evaluates to null or false, never true, when the status or body is null.
    """
    return (F.col("status") < FIRST_ERROR_STATUS) & (F.col("html") != "")


def fetch_sort_key() -> Column:
    """Return a chronological sort key for fetches, with ``fetch_id`` as the tiebreaker."""
    return F.struct("fetched_at", "fetch_id")


def html_chars() -> Column:
    """Return the length of a page's HTML in code points."""
    return F.length("html").cast("long").alias("html_chars")


def filter_usable_fetches(fetches: DataFrame) -> DataFrame:
    """Filter to usable fetches and add their storage key as ``page_key``."""
    return fetches.filter(is_usable()).withColumn("page_key", page_key("url"))


def get_first_fetch_ids(fetches: DataFrame, by: str) -> DataFrame:
    """Return the ``fetch_id`` of the earliest usable fetch per ``url`` or ``page_key``.

    Response bodies are dropped before the aggregation to avoid shuffling them.
    """
    fetch_metadata = filter_usable_fetches(fetches).select(by, "fetched_at", "fetch_id")
    return fetch_metadata.groupBy(by).agg(
        F.min(fetch_sort_key())["fetch_id"].alias("fetch_id")
    )


def build_retry_queue(fetches: DataFrame) -> DataFrame:
    """Return URLs that have no usable fetch, with their attempt count and latest status."""
    return (
        fetches.select(
            "url", "status", "fetched_at", "fetch_id", is_usable().alias("usable")
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.min("fetched_at").alias("first_tried_at"),
            F.max("fetched_at").alias("last_tried_at"),
            F.max_by("status", fetch_sort_key()).alias("last_status"),
            F.count_if("usable").alias("successes"),
        )
        .filter(F.col("successes") == 0)
        .drop("successes")
    )


def find_key_collisions(fetches: DataFrame) -> DataFrame:
    """Find storage keys shared by multiple URLs.

    ``first_url`` is the URL with the earliest usable fetch, which takes precedence. ``versions``
    counts a key's distinct bodies, compared by SHA-256 digest to avoid shuffling them.
    """
    return (
        filter_usable_fetches(fetches)
        .filter(F.col("page_key") != "")
        .select(
            "page_key",
            "url",
            F.sha2("html", 256).alias("digest"),
            fetch_sort_key().alias("order"),
        )
        .groupBy("page_key", "url", "digest")
        .agg(F.min("order").alias("order"))
        .groupBy("page_key")
        .agg(
            F.count_distinct("url").alias("urls"),
            F.count_distinct("digest").alias("versions"),
            F.min_by("url", "order").alias("first_url"),
        )
        .filter(F.col("urls") > 1)
    )
