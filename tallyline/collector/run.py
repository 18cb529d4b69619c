"""Collector job: follow links from season indexes to schedules to box scores and store new pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.collector import frontier
from tallyline.collector.fetches import get_first_fetch_ids
from tallyline.collector.site import (
    BOX_SCORES_COLLECTION,
    SCHEDULES_COLLECTION,
    SiteConfig,
)
from tallyline.collector.store import PageStore, page_counts
from tallyline.operators.filters import filter_not_null
from tallyline.plans.lineage import checkpoint_dataframe, staged
from tallyline.sources.inputs import enforce_input_schema
from tallyline.sources.publications import Publication


def collect_pages(
    leagues: DataFrame,
    fetches: DataFrame,
    store: PageStore,
    site: SiteConfig,
    report_path: str,
) -> Publication:
    """Store the linked schedules and box scores available in the fetch log and publish a report.

    For each key new to its collection, the first link with a usable fetch supplies the page. Keys
    are processed independently, so an interrupted run resumes to the same result and reruns are
    idempotent.

    The report contains ``page_counts`` per collection and ``wanted_urls``, the fetcher's queue:
    indexes with no usable fetch (their ``collection`` is null) and links to unstored keys.
    """
    leagues, fetches = enforce_input_schema(leagues, "leagues"), enforce_input_schema(
        fetches, "crawl_pages"
    )

    def ingest_candidates(candidates: DataFrame, collection: str) -> DataFrame:
        """Store the candidates that have a usable fetch and return the URLs still pending."""
        urls = candidates.groupBy("page_key", "url").agg(F.min("rank").alias("rank"))
        urls = frontier.exclude_stored_pages(urls, store.pages(), collection).join(
            first_fetch_ids, "url", "left"
        )
        urls = checkpoint_dataframe(urls)
        fetched_urls = filter_not_null(urls, "fetch_id")
        store.add(
            frontier.deduplicate_by_page_key(fetched_urls, "fetch_id"),
            fetches,
            collection,
        )
        pending_urls = urls.join(fetched_urls, "page_key", "left_anti")
        return pending_urls.select(F.lit(collection).alias("collection"), "url")

    with staged(get_first_fetch_ids(fetches, by="url")) as first_fetch_ids:
        pending_indexes = (
            site.seed_urls(leagues)
            .join(first_fetch_ids, "url", "left_anti")
            .select("url")
        )
        pending_schedules = ingest_candidates(
            frontier.find_schedule_candidates(leagues, fetches, site),
            SCHEDULES_COLLECTION,
        )
        pending_box_scores = ingest_candidates(
            frontier.find_box_score_candidates(store.pages(), site),
            BOX_SCORES_COLLECTION,
        )
        pending_urls = pending_schedules.union(pending_box_scores).unionByName(
            pending_indexes, allowMissingColumns=True
        )
        report = Publication(leagues.sparkSession, report_path)
        return report.write(
            {"wanted_urls": pending_urls, "page_counts": page_counts(store.pages())}
        )
