"""Page store with one page per collection and key, using first-write-wins semantics."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.collector.fetches import (
    fetch_sort_key,
    get_first_fetch_ids,
    html_chars,
    filter_usable_fetches,
)
from tallyline.collector.frontier import exclude_stored_pages
from tallyline.collector.site import HTML_END_TAG, HTML_EXTENSION
from tallyline.operators.joins import salted_lookup_join
from tallyline.plans.lineage import Workspace, staged
from tallyline.schemas import LONG, PAGE_STORE_SCHEMA, STRING, extend_schema
from tallyline.sources.page_versions import (
    DAMAGED,
    INTACT,
    PAGE_KEY_COLUMNS,
    REPAIR,
    get_current_pages,
)
from tallyline.sources.tables import DEFAULT_BUCKETS, BatchLog, HashPartitioner

STORED_PAGES_SCHEMA = extend_schema(PAGE_STORE_SCHEMA, fetch_id=LONG, page_state=STRING)


def is_damaged() -> Column:
    """Check whether a stored HTML page is empty or truncated. Its key would block a refetch."""
    return F.col("page_key").contains(HTML_EXTENSION) & ~F.col("html").contains(
        HTML_END_TAG
    )


def page_counts(pages: DataFrame) -> DataFrame:
    """Return the page count, empty page count and total UTF-8 byte size of each collection."""
    return pages.groupBy("collection").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("html") == "").alias("empty_pages"),
        F.sum(F.octet_length("html")).alias("size_bytes"),
    )


class PageStore:
    """A writable page store at ``path``, created if it does not exist.

    ``fetch_id`` identifies a page's source fetch and is null for imported pages. Inserts and
    repairs are append-only and idempotent, so they are safe to retry after an interruption.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        partitioner = HashPartitioner("page_key", buckets)
        self._table = BatchLog(
            spark, path, STORED_PAGES_SCHEMA, partitioner, ["collection", "page_state"]
        )

    def pages(self) -> DataFrame:
        """Return a snapshot of the currently stored pages."""
        return get_current_pages(self._table.read()).drop("batch")

    def inventory(self, *columns: Column) -> DataFrame:
        """Return each page's key columns, URL and HTML length, followed by the given columns."""
        return self.pages().select(*PAGE_KEY_COLUMNS, "url", html_chars(), *columns)

    def import_pages(self, pages: DataFrame) -> None:
        """Import externally collected pages, which must be unique by collection and key.

        Pages read from plain directories have no ``url`` column, so it is stored as null.
        """
        url = F.col("url") if "url" in pages.columns else F.lit(None).cast(STRING)
        new_pages = pages.join(
            self.pages().select(*PAGE_KEY_COLUMNS), PAGE_KEY_COLUMNS, "left_anti"
        )
        new_pages = new_pages.withColumns(
            {"url": url, "fetch_id": F.lit(None).cast(LONG)}
        )
        self._append(new_pages, pages)

    def add(
        self, selected_fetch_ids: DataFrame, fetches: DataFrame, collection: str
    ) -> None:
        """Insert the page for the one ``fetch_id`` selected per ``page_key``, skipping existing keys."""
        pages = fetches.select(
            "fetch_id", "url", "html", F.lit(collection).alias("collection")
        )
        with staged(
            exclude_stored_pages(selected_fetch_ids, self.pages(), collection)
        ) as new_keys:
            self._append(pages.join(new_keys, "fetch_id"), new_keys)

    def offer(self, fetches: DataFrame, collection: str) -> None:
        """Insert the earliest usable fetch of each key that is not yet in the collection."""
        first_fetch_ids = get_first_fetch_ids(fetches, by="page_key").filter(
            F.col("page_key") != ""
        )
        self.add(first_fetch_ids, fetches, collection)

    def repair(self, fetches: DataFrame) -> None:
        """Replace each damaged page with the latest complete fetch of its URL.

        Pages without a URL are matched on ``page_key``, and pages with no complete fetch are left
        unchanged. Selecting the fetches scans the HTML bodies once and never shuffles them.
        """
        by_url, by_key = (
            F.concat(F.lit(f"{name} "), name) for name in ("url", "page_key")
        )
        join_key = F.coalesce(by_url, by_key).alias("clue")
        latest_fetch_ids = (
            filter_usable_fetches(fetches)
            .filter(F.col("html").contains(HTML_END_TAG))
            .select(
                F.explode(F.array(by_url, by_key)).alias("clue"),
                "fetched_at",
                "fetch_id",
            )
            .groupBy("clue")
            .agg(F.max(fetch_sort_key())["fetch_id"].alias("fetch_id"))
        )
        with Workspace() as workspace:
            damaged_pages = workspace.stage(
                self.pages().filter(is_damaged()).select(*PAGE_KEY_COLUMNS, join_key)
            )
            repairs = workspace.stage(
                salted_lookup_join(damaged_pages, latest_fetch_ids, "clue")
            )
            repaired_pages = fetches.select("fetch_id", "url", "html").join(
                repairs, "fetch_id"
            )
            self._append(repaired_pages, repairs, REPAIR)

    def _append(self, pages: DataFrame, keys: DataFrame, state: str = INTACT) -> None:
        """Append pages as a new batch, using ``keys`` to cheaply estimate the rows per bucket."""
        pages_with_state = pages.withColumn(
            "page_state", F.when(is_damaged(), DAMAGED).otherwise(state)
        )
        self._table.add(uuid.uuid4().hex, pages_with_state, self._table.sizes_of(keys))
