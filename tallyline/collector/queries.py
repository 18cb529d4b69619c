"""Named collector queries over a directory of input tables.

Queries that modify the page store run on a copy in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.collector import fetches, frontier, games, links, results
from tallyline.collector.run import collect_pages
from tallyline.collector.site import BOX_SCORES_COLLECTION, SiteConfig
from tallyline.collector.store import PageStore, is_damaged, page_counts
from tallyline.defaults import SITE_PREFIX
from tallyline.plans.lineage import new_scratch_path
from tallyline.plans.parallelism import ensure_min_parallelism
from tallyline.sources.inputs import load

SITE = SiteConfig(SITE_PREFIX)


def _load_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "leagues")


def _load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "crawl_pages")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "page_store")


def _load_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetches.filter_usable_fetches(
        ensure_min_parallelism(_load_fetches(spark, data_dir))
    ).select("fetch_id", "html")


def _create_writable_store(spark: SparkSession, data_dir: str) -> PageStore:
    store = PageStore(spark, new_scratch_path(spark, "page-store"))
    store.import_pages(_store(spark, data_dir))
    return store


def season_seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl's seed URLs: one index URL per league and season."""
    return SITE.seed_urls(_load_leagues(spark, data_dir))


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable fetches with their page key and HTML length."""
    usable_fetches = fetches.filter_usable_fetches(_load_fetches(spark, data_dir))
    return usable_fetches.select("fetch_id", "url", "page_key", fetches.html_chars())


def fetch_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempted URLs that have no usable fetch."""
    return fetches.build_retry_queue(_load_fetches(spark, data_dir))


def page_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page keys shared by multiple URLs, of which only the first would be stored."""
    return fetches.find_key_collisions(_load_fetches(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all anchors from each fetched page, numbered in document order."""
    return links.all_links(_load_fetched_pages(spark, data_dir))


def extract_scoped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the anchors in each fetched page's month menu."""
    return links.scoped_links(
        _load_fetched_pages(spark, data_dir), SITE.menu_tag, SITE.menu_class
    )


def schedule_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedule pages that are linked but not yet stored."""
    inputs = (
        _load_leagues(spark, data_dir),
        _load_fetches(spark, data_dir),
        _store(spark, data_dir),
    )
    return frontier.build_schedule_frontier(*inputs, SITE)


def boxscore_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box scores for the configured years that are linked but not yet stored."""
    return frontier.build_box_score_frontier(_store(spark, data_dir), SITE)


def collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked and stored box scores per league and season."""
    return frontier.compute_collection_progress(_store(spark, data_dir), SITE)


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL reachable from the season indexes, with its link depth."""
    return frontier.compute_crawl_depths(
        _load_leagues(spark, data_dir),
        ensure_min_parallelism(_load_fetches(spark, data_dir)),
        SITE,
    )


def stored_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, empty page count and total size of each collection."""
    return page_counts(_store(spark, data_dir))


def page_store_sink(
    spark: SparkSession, data_dir: str, collection: str = BOX_SCORES_COLLECTION
) -> DataFrame:
    """Insert fetched box scores with new keys into a collection and return the store inventory."""
    store = _create_writable_store(spark, data_dir)
    store.offer(
        _load_fetches(spark, data_dir).filter(SITE.is_box_score_link(F.col("url"))),
        collection,
    )
    return store.inventory(F.isnotnull("fetch_id").alias("is_new"))


def page_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty and truncated pages with complete fetches and return the store inventory."""
    store = _create_writable_store(spark, data_dir)
    store.repair(_load_fetches(spark, data_dir))
    outcome = F.when(F.isnotnull("fetch_id"), "repaired").when(is_damaged(), "damaged")
    return store.inventory(outcome.otherwise("intact").alias("outcome"))


def schedule_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game listed on a stored schedule."""
    return games.schedule_games(ensure_min_parallelism(_store(spark, data_dir)))


def box_score_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per player and stored box score."""
    return games.parse_player_stats(ensure_min_parallelism(_store(spark, data_dir)))


def box_score_games_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the games table from stored box scores and return it with the quarantined rows."""
    publication = games.load_games(
        ensure_min_parallelism(_store(spark, data_dir)),
        new_scratch_path(spark, "games"),
    )
    return publication.read("games").unionByName(
        publication.read("quarantine"), allowMissingColumns=True
    )


def schedule_box_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's schedule score with its stored box score."""
    return games.reconcile_games(ensure_min_parallelism(_store(spark, data_dir)), SITE)


def collected_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored box scores into the game results table used by the models."""
    game_results, _ = results.game_results(
        ensure_min_parallelism(_store(spark, data_dir)), SITE
    )
    return game_results


def unusable_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored box scores that produce no game result, with the rejection reason."""
    _, rejected_pages = results.game_results(
        ensure_min_parallelism(_store(spark, data_dir)), SITE
    )
    return rejected_pages
