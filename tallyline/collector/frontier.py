"""Crawl frontiers, collection progress and crawl depth.

A *candidates* DataFrame has one row per link: the target's ``page_key`` and ``url``, and a
``rank`` that orders links by source page key, then by position within the page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.collector import links
from tallyline.collector.fetches import fetch_sort_key, filter_usable_fetches
from tallyline.collector.site import (
    BOX_SCORES_COLLECTION,
    SCHEDULES_COLLECTION,
    SiteConfig,
)
from tallyline.functions import html
from tallyline.functions.urls import absolute_url, page_key
from tallyline.operators.filters import filter_not_null
from tallyline.operators.graphs import compute_shortest_depths
from tallyline.plans.lineage import materialize_to_parquet

_SCHEDULE_KEY_PATTERN = r"(?s)\A([A-Z]+)_([0-9]{4})_games.*\.html\z"


def filter_by_collection(store: DataFrame, collection: str) -> DataFrame:
    """Return the stored pages in the given collection."""
    return store.filter(F.col("collection") == collection)


def exclude_stored_pages(
    pages: DataFrame, store: DataFrame, collection: str
) -> DataFrame:
    """Drop rows whose ``page_key`` is already in the collection. Empty pages count as stored."""
    return pages.join(
        filter_by_collection(store, collection).select("page_key"),
        "page_key",
        "left_anti",
    )


def _candidates(page_links: DataFrame, site: SiteConfig) -> DataFrame:
    targets = links.resolve_links(page_links, site.prefix).filter(
        F.col("page_key") != ""
    )
    return targets.select(
        "page_key", "url", F.struct("parent", "link_no").alias("rank")
    )


def find_schedule_candidates(
    leagues: DataFrame, fetches: DataFrame, site: SiteConfig
) -> DataFrame:
    """Return the menu links from the earliest usable fetch of each season index."""
    index_pages = (
        filter_not_null(
            filter_usable_fetches(fetches).withColumn(
                "league", site.indexed_league(F.col("url"))
            ),
            "league",
        )
        .groupBy("league", "url")
        .agg(F.min_by("html", fetch_sort_key()).alias("html"))
        .join(leagues, "league", "left_semi")
        .select(page_key("url").alias("parent"), "html")
    )
    return _candidates(
        links.scoped_links(index_pages, site.menu_tag, site.menu_class), site
    )


def find_box_score_candidates(store: DataFrame, site: SiteConfig) -> DataFrame:
    """Return the box-score links from stored schedules for the configured years."""
    schedules = filter_by_collection(store, SCHEDULES_COLLECTION).filter(
        site.is_wanted_schedule(F.col("page_key"))
    )
    page_links = links.all_links(
        schedules.select(F.col("page_key").alias("parent"), "html")
    )
    return _candidates(page_links.filter(site.is_box_score_link(F.col("href"))), site)


def deduplicate_by_page_key(candidates: DataFrame, column: str = "url") -> DataFrame:
    """Keep ``column`` from the first link by ``rank`` per ``page_key``, even if URLs share a key."""
    return candidates.groupBy("page_key").agg(
        F.min(F.struct("rank", column))[column].alias(column)
    )


def build_schedule_frontier(
    leagues: DataFrame, fetches: DataFrame, store: DataFrame, site: SiteConfig
) -> DataFrame:
    """Return schedule pages that are linked from season indexes but not yet stored."""
    return exclude_stored_pages(
        deduplicate_by_page_key(find_schedule_candidates(leagues, fetches, site)),
        store,
        SCHEDULES_COLLECTION,
    )


def build_box_score_frontier(store: DataFrame, site: SiteConfig) -> DataFrame:
    """Return unstored box scores linked from stored schedules for the configured years."""
    return exclude_stored_pages(
        deduplicate_by_page_key(find_box_score_candidates(store, site)),
        store,
        BOX_SCORES_COLLECTION,
    )


def _get_season_schedules(store: DataFrame) -> DataFrame:
    schedules = filter_by_collection(store, SCHEDULES_COLLECTION).filter(
        F.col("page_key").rlike(_SCHEDULE_KEY_PATTERN)
    )
    return schedules.select(
        F.regexp_extract("page_key", _SCHEDULE_KEY_PATTERN, 1).alias("league"),
        F.regexp_extract("page_key", _SCHEDULE_KEY_PATTERN, 2)
        .try_cast("int")
        .alias("season"),
        "html",
    )


def find_linked_box_scores(store: DataFrame, site: SiteConfig) -> DataFrame:
    """Return each box-score ``page_key`` linked from schedules, per ``league`` and ``season``."""
    return (
        links.all_links(_get_season_schedules(store))
        .filter(site.is_box_score_link(F.col("href")))
        .select("league", "season", page_key("href").alias("page_key"))
        .filter(F.col("page_key") != "")
        .distinct()
    )


def compute_collection_progress(store: DataFrame, site: SiteConfig) -> DataFrame:
    """Count stored schedules and their linked and stored box scores per league and season."""
    stored_keys = filter_by_collection(store, BOX_SCORES_COLLECTION).select(
        "page_key", F.lit(True).alias("held")
    )
    return (
        find_linked_box_scores(store, site)
        .join(stored_keys, "page_key", "left")
        .unionByName(
            _get_season_schedules(store).drop("html"), allowMissingColumns=True
        )
        .groupBy("league", "season")
        .agg(
            F.count_if(F.isnull("page_key")).alias("schedules"),
            F.count("page_key").alias("linked"),
            F.count("held").alias("stored"),
        )
        .withColumn("share", F.try_divide("stored", "linked"))
    )


def compute_crawl_depths(
    leagues: DataFrame, fetches: DataFrame, site: SiteConfig
) -> DataFrame:
    """Compute the minimum link ``depth`` of every URL reachable from the season indexes.

    Links come from each URL's earliest usable fetch. Without one, ``has_page`` is false and
    traversal stops at that URL.
    """
    hrefs = F.array_distinct(html.hrefs(html.opening_tags(F.col("html"), "a")))
    pages = materialize_to_parquet(
        filter_usable_fetches(fetches)
        .select("url", hrefs.alias("hrefs"), fetch_sort_key().alias("order"))
        .groupBy("url")
        .agg(F.min_by("hrefs", "order").alias("hrefs")),
        "links",
    )
    edges = (
        pages.select(F.col("url").alias("src"), F.explode("hrefs").alias("href"))
        .filter(F.col("href") != "")
        .select("src", absolute_url(F.col("href"), site.prefix).alias("dst"))
    )
    league = site.indexed_league(F.col("url")).alias("league")
    index_pages = filter_not_null(
        pages.select(F.col("url").alias("node"), league), "league"
    )
    depths = compute_shortest_depths(
        edges, seeds=index_pages.join(leagues, "league", "left_semi")
    )
    fetched_urls = pages.select("url", F.lit(True).alias("has_page"))
    return (
        depths.toDF("url", "depth")
        .join(fetched_urls, "url", "left")
        .fillna({"has_page": False})
    )
